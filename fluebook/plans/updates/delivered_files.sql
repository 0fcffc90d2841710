-- The lines and the header of every delivered file.
SELECT file_name,
    regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^' || chr(65279), ''), '\r?\n') AS lines,
    list_transform(string_split(lines[1], ','), lambda name: regexp_replace(name, '^"(.*)"$', '\1')) AS header,
    ['REGISTRY_CODE', 'INSTALLATION_IDENTIFIER', 'PERIOD_YEAR',
        'VERIFIED_EMISSIONS', 'ALLOCATION', 'EXCLUDED'] AS required
FROM report_files
