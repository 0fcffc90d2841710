-- The typed values or the problem of every data line.
-- Uses: delivered_files
WITH numbered AS (
    SELECT file_name, required, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line,
        list_transform(regexp_extract_all(lines[1] || ',', '("[^"]*"|[^,]*),', 1), lambda name: trim(name, '"'))
            AS header
    FROM delivered_files
    WHERE list_has_all(delivered_files.header, required)
), split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), picked AS (
    SELECT *, list_transform(required, lambda name: nullif(trim(
        replace(regexp_replace(fields[list_position(header, name)], '^"(.*)"$', '\1'), '""', '"'), ' '), '')) AS cells
    FROM split
), judged AS (
    SELECT file_name, line_no, CASE
        WHEN array_to_string(fields, ',') <> line OR len(fields) <> len(header) THEN 'field_count'
        WHEN lower(cells[6]) NOT IN ('true', 'false') OR cells[3] IS NOT NULL AND try_cast(cells[3] AS INTEGER) IS NULL
            OR len(list_filter(cells[2:5], lambda cell: cell IS NOT NULL
                AND (NOT regexp_full_match(cell, '[+-]?[0-9]+') OR try_cast(cell AS BIGINT) IS NULL))) > 0
            THEN 'bad_value'
        WHEN cells[1] || cells[2] || cells[3] IS NULL THEN 'missing_key'
    END AS problem, cells
    FROM picked
)
SELECT file_name, line_no, kept[1] AS registry_code, kept[2]::BIGINT AS installation_identifier,
    kept[3]::INTEGER AS period_year, nullif(kept[4]::BIGINT, -1) AS verified_emissions,
    nullif(kept[5]::BIGINT, -1) AS allocation, kept[6]::BOOLEAN AS excluded, problem
FROM (SELECT *, if(problem IS NULL, cells, NULL) AS kept FROM judged)
