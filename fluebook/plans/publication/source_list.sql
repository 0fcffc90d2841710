-- The three tables and three statistics files behind the figures, each with its version and size.
-- Uses: sites, indicators
SELECT 'installations' AS source, NULL::VARCHAR AS title, (SELECT max(as_of) FROM sites) AS version,
    count(*) AS n_records, NULL::VARCHAR AS problem
FROM installations
UNION ALL
SELECT 'installation_years', NULL, min(period_year) || '-' || max(period_year), count(*), NULL FROM installation_years
UNION ALL
SELECT 'region_shapes', NULL, NULL, count(*), NULL FROM region_shapes
UNION ALL
SELECT file_name, if(fault IS NULL, doc ->> 'label', NULL),
    if(fault IS NULL, json_keys(doc, '$.dimension.time.category.index')[1], NULL), if(fault IS NULL, n, 0), fault
FROM (
    SELECT file_name, try_cast(json_text AS JSON) AS doc, coalesce(n, 0) AS n,
        if(stat_files.file_name IS NULL, 'missing', problem) AS fault
    FROM (VALUES ('gdp_2023.json'), ('pop_2024.json'), ('ghg_2023.json')) AS wanted(file_name)
    LEFT JOIN stat_files USING (file_name)
    LEFT JOIN (SELECT file_name, count(*) AS n, max(problem) AS problem FROM indicators GROUP BY ALL) USING (file_name)
)
