-- The first fault of each stationary installation's coordinates.
-- Uses: stationary, region_assignment, region_countries
WITH judged AS (
    SELECT *, CASE
        WHEN lat IS NULL OR lon IS NULL THEN 'unreadable'
        WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'off_globe'
        WHEN lat = 0 OR lon = 0 THEN 'zero'
        WHEN owner <> registry_code THEN 'wrong_country'
        WHEN nuts2 IS NULL AND registry_code IN (SELECT owner FROM region_countries) THEN 'no_region'
    END AS issue
    FROM stationary LEFT JOIN region_assignment ON id = installation_id LEFT JOIN region_countries USING (nuts2)
)
SELECT installation_id, registry_code AS country, issue, lat, lon,
    if(issue = 'wrong_country', nuts2, NULL) AS found_region
FROM judged
WHERE issue IS NOT NULL
