-- Every cell of the summary document.
-- Uses: headline_totals, concentration_shares, lorenz_curve, top_emitters, sector_breakdown
-- Uses: top_countries, yearly_series, closures_by_year, last_year_histogram, exit_cohorts
-- Uses: status_counts, allocation_summary, allocation_by_sector, long_run_trend, hard_to_abate_core
-- Uses: change_summary, change_by_sector
WITH entries(section, key, entry) AS (
    SELECT 'source', '', json_object('extract_as_of', max(as_of)) FROM sites
    UNION ALL SELECT 'headline_totals', '', to_json(r) FROM headline_totals AS r
    UNION ALL SELECT 'concentration_shares', 'top_n', to_json(r) FROM concentration_shares AS r
    UNION ALL SELECT 'lorenz_curve', 'rank', to_json(r) FROM lorenz_curve AS r
    UNION ALL SELECT 'top_emitters', 'rank', to_json(r) FROM top_emitters AS r
    UNION ALL SELECT 'sector_breakdown', 'sector', to_json(r) FROM sector_breakdown AS r
    UNION ALL SELECT 'top_countries', 'country', to_json(r) FROM top_countries AS r
    UNION ALL SELECT 'yearly_series', 'year', to_json(r) FROM yearly_series AS r
    UNION ALL SELECT 'closures_by_year', 'year', to_json(r) FROM closures_by_year AS r
    UNION ALL SELECT 'last_year_histogram', 'year', to_json(r) FROM last_year_histogram AS r
    UNION ALL SELECT 'exit_cohorts', 'year', to_json(r) FROM exit_cohorts AS r WHERE year = 2020
    UNION ALL SELECT 'status_counts', 'status', to_json(r) FROM status_counts AS r
    UNION ALL SELECT 'allocation_summary', '', to_json(r) FROM allocation_summary AS r
    UNION ALL SELECT 'allocation_by_sector', 'sector', to_json(r) FROM allocation_by_sector AS r
    UNION ALL SELECT 'long_run_trend', '', to_json(r) FROM long_run_trend AS r
    UNION ALL SELECT 'hard_to_abate_core', '', to_json(r) FROM hard_to_abate_core AS r
    UNION ALL SELECT 'change_summary', '', to_json(r) FROM change_summary AS r
    UNION ALL SELECT 'change_by_sector', 'sector', to_json(r) FROM change_by_sector AS r
)
SELECT section, if(key = '', '', entry ->> key) AS item, field,
    if(json_type(entry -> field) = 'VARCHAR', NULL, try_cast(entry ->> field AS DOUBLE)) AS number,
    if(json_type(entry -> field) = 'VARCHAR', entry ->> field, NULL) AS label
FROM (SELECT *, unnest(json_keys(entry)) AS field FROM entries)
WHERE field <> key
