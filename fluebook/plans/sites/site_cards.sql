-- The detail card of every site.
-- Uses: sites, site_table, site_calendar
SELECT installation_id, t.name, t.holder, t.city, t.postal_code, t.activity, t.activity_code, t.nace, t.permit_id,
    t.first_year, t.n_years, t.revoked_year, t.excluded_2025, tonnes AS tonnes_2025, tonnes_2024,
    if(tonnes > 0 AND tonnes_2024 > 0, 1e2 * (tonnes - tonnes_2024) / tonnes_2024, NULL) AS vs_2024_pct,
    change AS vs_baseline_pct, allocation AS allocated_t,
    if(tonnes > 0, 1e2 * coalesce(allocation, 0) / tonnes, NULL) AS coverage_pct,
    if(tonnes > 0, coalesce(allocation, 0) - tonnes, NULL) AS balance_t,
    trajectory
FROM sites
JOIN (SELECT installation_id, list(tonnes ORDER BY year) AS trajectory FROM site_calendar GROUP BY ALL)
    USING (installation_id)
JOIN site_table AS t ON t.id = installation_id
