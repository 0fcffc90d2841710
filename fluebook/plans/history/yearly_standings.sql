-- Every site's tonnes, status and rank in each year.
-- Uses: site_calendar
SELECT *, lag(rank) OVER (PARTITION BY installation_id ORDER BY year) - rank AS places_gained
FROM (
    SELECT installation_id, year, tonnes, CASE
        WHEN closed AND (year = 2025 OR revoked_year <= year) THEN 'closed'
        WHEN tonnes > 0 THEN 'reporting'
        WHEN first_year <= year THEN 'stopped'
        ELSE 'never'
    END AS status,
    if(tonnes > 0, row_number() OVER (PARTITION BY year ORDER BY tonnes DESC NULLS LAST, installation_id), NULL) AS rank
    FROM site_calendar
)
