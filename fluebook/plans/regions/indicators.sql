-- Every value of the usable statistics files, and one row for each rejected file.
WITH parsed AS (
    SELECT file_name, try_cast(json_text AS JSON) AS doc,
        try_cast(doc -> 'id' AS VARCHAR[]) AS ids, try_cast(doc -> 'size' AS BIGINT[]) AS sizes,
        try_cast(doc -> '$.dimension.geo.category.index' AS MAP(VARCHAR, VARCHAR)) AS positions,
        try_cast(doc -> 'value' AS MAP(VARCHAR, VARCHAR)) AS cells
    FROM stat_files
), judged AS MATERIALIZED (
    SELECT file_name, positions, cells, json_keys(doc, '$.dimension.time.category.index')[1] AS period, CASE
        WHEN ids IS NULL OR sizes IS NULL OR positions IS NULL OR cells IS NULL THEN 'unreadable'
        WHEN ids[-1] <> 'time' OR len(list_filter(ids, lambda id, i: id <> 'geo' AND sizes[i] <> 1)) > 0
            THEN 'wrong_shape'
    END AS problem
    FROM parsed
)
SELECT file_name, geo, period, try_cast(cell AS DOUBLE) AS value, problem
FROM (SELECT file_name, period, problem, unnest(map_keys(positions)) AS geo,
    unnest(map_values(positions)) AS slot FROM judged)
JOIN (SELECT file_name, unnest(map_keys(cells)) AS slot, unnest(map_values(cells)) AS cell FROM judged)
    USING (file_name, slot)
WHERE problem IS NULL
UNION ALL
SELECT file_name, '', NULL, NULL, problem FROM judged WHERE problem IS NOT NULL
