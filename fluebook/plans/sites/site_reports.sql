-- Every yearly row that belongs to a site.
-- Uses: stationary
SELECT installation_id, period_year AS year, nullif(verified_emissions, -1) AS tonnes, allocation, excluded
FROM stationary JOIN installation_years USING (registry_code, installation_identifier)
WHERE lat IS NOT NULL AND lon IS NOT NULL
