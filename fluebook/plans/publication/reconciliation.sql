-- Each country's rows and tonnes in the published files; none if publication is blocked.
-- Uses: located_sites, point_features, publication_checks, indicators
SELECT country, count(*) AS extract_rows, count(*) AS map_rows, count(*) AS assignment_rows, count(*) AS site_rows,
    count(nuts2) AS assigned, count(id) AS features, coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025
FROM located_sites LEFT JOIN point_features ON id = installation_id
WHERE NOT EXISTS (FROM publication_checks WHERE blocking AND NOT passed)
    AND 3 = (
        SELECT count(*) FROM stat_files
        WHERE file_name IN ('gdp_2023.json', 'pop_2024.json', 'ghg_2023.json')
            AND file_name NOT IN (SELECT file_name FROM indicators WHERE problem IS NOT NULL)
    )
GROUP BY ALL
