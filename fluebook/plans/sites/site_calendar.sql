-- Every site in every year from 2013 to 2025, with or without a report.
-- Uses: sites, site_years
SELECT every.*, tonnes, allocation
FROM (
    SELECT installation_id, country, sector, holder, closed, revoked_year, first_year,
        unnest(range(2013, 2026))::INTEGER AS year
    FROM sites
) AS every
LEFT JOIN site_years USING (installation_id, year)
