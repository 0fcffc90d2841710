-- The sites' reports added up by year, repeats included.
-- Uses: sites
SELECT period_year AS year, round(sum(nullif(verified_emissions, -1)) / 1e6) AS mt,
    count(if(verified_emissions > 0, 1, NULL)) AS n_emitting, count(if(excluded, 1, NULL)) AS n_excluded
FROM installation_years SEMI JOIN sites USING (registry_code, installation_identifier)
WHERE period_year >= 2013 AND period_year <= 2025
GROUP BY ALL
