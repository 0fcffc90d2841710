-- One row per site with its classes and its current figures.
-- Uses: stationary, site_reports, site_years, sector_codes
WITH emitting AS (
    SELECT installation_id, min(year) AS first_year, max(year) AS last_year, count(*) AS n_positive,
        first(tonnes ORDER BY year DESC, tonnes DESC) AS last_tonnes,
        avg(tonnes::DOUBLE) FILTER (year IN (2021, 2022, 2023)) AS baseline
    FROM site_reports
    WHERE tonnes > 0
    GROUP BY ALL
), ranks AS (
    SELECT installation_id, row_number() OVER (ORDER BY tonnes DESC, installation_id) AS rank
    FROM site_years
    WHERE year = 2025 AND tonnes > 0
)
SELECT stationary.*, registry_code AS country, account_holder_name AS holder,
    coalesce(sector, 'Other') AS sector,
    permit_revocation_date IS NOT NULL AS closed,
    try_cast(regexp_extract(permit_revocation_date, '^[0-9]{4}') AS INTEGER) AS revoked_year,
    first_year, last_year, last_tonnes, coalesce(n_positive, 0)::INTEGER AS n_positive, baseline, rank,
    now.tonnes, now.allocation, now.excluded, before.tonnes AS tonnes_2024,
    if(now.tonnes > 0, 1e2 * (now.tonnes - baseline) / baseline, NULL) AS change,
    if(closed, 'closed', if(rank IS NOT NULL, 'reporting', if(last_year IS NULL, 'never', 'stopped'))) AS status
FROM stationary
LEFT JOIN sector_codes USING (activity_type_code)
LEFT JOIN emitting USING (installation_id)
LEFT JOIN ranks USING (installation_id)
LEFT JOIN (FROM site_years WHERE year = 2025) AS now USING (installation_id)
LEFT JOIN (FROM site_years WHERE year = 2024) AS before USING (installation_id)
WHERE lat IS NOT NULL AND lon IS NOT NULL
