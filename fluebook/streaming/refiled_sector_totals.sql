-- Yearly sector totals after all filings.
-- Uses: sites, site_calendar, current_filings
WITH valued AS (
    SELECT sector, year, filing_id,
        CASE WHEN filing_id IS NULL THEN tonnes WHEN withdrawn IS NOT TRUE THEN verified_emissions END AS value
    FROM (SELECT *, year AS period_year FROM site_calendar)
    JOIN (SELECT installation_id, registry_code, installation_identifier FROM sites) USING (installation_id)
    LEFT JOIN current_filings USING (registry_code, installation_identifier, period_year)
)
SELECT sector, year, sum(greatest(value, 0))::BIGINT AS tonnes, count(*) FILTER (value > 0) AS n_emitting,
    count(filing_id) AS n_refiled
FROM valued
GROUP BY ALL
