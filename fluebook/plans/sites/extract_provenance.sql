-- What went into the extract and what was lost.
-- Uses: stationary, sites
SELECT count(*) AS n_rows, 26 AS n_columns, (SELECT count(*) FROM stationary) AS stationary_in_base,
    (SELECT count(*) FROM stationary WHERE lat IS NULL OR lon IS NULL) AS dropped_without_coordinates,
    count(last_year) AS rows_with_any_emission,
    coalesce(list_sort(list_distinct(list(as_of))), []) AS as_of
FROM sites
