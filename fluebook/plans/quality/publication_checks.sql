-- The checks that guard publication.
-- Uses: stationary, sites, site_years, map_layer, region_contacts, region_assignment
WITH results(check_name, blocking, violations) AS (
    SELECT 'unique_id', true, count(*) - count(DISTINCT installation_id) FROM sites
    UNION ALL SELECT 'non_negative', true, count(*) FROM sites WHERE tonnes < 0 OR tonnes_2024 < 0 OR last_tonnes < 0
    UNION ALL SELECT 'map_row_parity', true, abs(count(*) - (SELECT count(*) FROM sites)) FROM map_layer
    UNION ALL SELECT 'single_region', true, count(DISTINCT (installation_id, nuts_id)) - count(DISTINCT installation_id)
        FROM region_contacts WHERE inside
    UNION ALL SELECT 'has_coordinates', false, count(*) FROM stationary WHERE lat IS NULL OR lon IS NULL
    UNION ALL SELECT 'history_non_negative', false, count(DISTINCT installation_id) FROM site_years WHERE tonnes < 0
    UNION ALL SELECT 'has_region', false, count(*) FROM region_assignment WHERE nuts2 IS NULL
)
SELECT check_name, blocking,
    if(check_name = 'has_coordinates', (SELECT count(*) FROM stationary), (SELECT count(*) FROM sites)) AS checked,
    violations, violations = 0 AS passed
FROM results
