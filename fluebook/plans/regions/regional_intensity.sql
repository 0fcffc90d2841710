-- Each region's tonnes per inhabitant and per million euro.
-- Uses: located_sites, region_statistics
SELECT nuts2, name_latn AS name, cntr_code AS country, n_sites, tonnes_2025,
    tonnes_2025 / nullif(population, 0) AS t_per_capita, tonnes_2025 / nullif(gdp, 0) AS t_per_meur
FROM (
    SELECT nuts2, count(*) AS n_sites, coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025 FROM located_sites GROUP BY ALL
)
JOIN region_shapes ON nuts_id = nuts2
LEFT JOIN region_statistics USING (nuts2)
