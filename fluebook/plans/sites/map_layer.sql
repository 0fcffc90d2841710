-- Every site with the labels and rounded figures of the map.
-- Uses: sites
SELECT installation_id, installation_name, holder AS account_holder, country, city,
    if(last_year IS NULL, 'No reported emissions', replace(sector, 'heat', 'heat (combustion)')) AS sector,
    activity_type AS activity,
    coalesce('Top ' || list_filter([20, 100, 500], lambda cut: rank <= cut)[1],
        if(tonnes > 0, 'Other emitter 2025', 'No 2025 emissions')) AS emitter_rank,
    MAP {'closed': 'Closed (permit revoked)', 'reporting': 'Reporting in 2025', 'never': 'Never reported',
        'stopped': 'Stopped reporting (not revoked)'}[status] AS status,
    last_year, revoked_year,
    coalesce(round(last_tonnes / 1e6 * 1e3) / 1e3, 0) AS mt_last,
    round(tonnes / 1e6 * 1e3) / 1e3 AS mt_2025,
    round(tonnes_2024 / 1e6 * 1e3) / 1e3 AS mt_2024,
    round(baseline / 1e6 * 1e3) / 1e3 AS mt_base,
    round(change * 1e1) / 1e1 AS change_pct,
    n_positive AS years_reporting, coord_source, lat AS latitude, lon AS longitude
FROM sites
