-- The columns that each delivered file lacks.
-- Uses: delivered_files
SELECT file_name, list_has_all(header, required) AS accepted,
    list_filter(required, lambda name: NOT list_contains(header, name)) AS missing_columns,
    len(list_filter(lines[2:], lambda line: line <> '')) AS data_lines
FROM delivered_files
