-- The current filing of each report that is not withdrawn.
-- Uses: current_filings
SELECT registry_code, installation_identifier, period_year, filing_id,
    nullif(verified_emissions, -1) AS verified_emissions, nullif(allocation, -1) AS allocation, excluded, n_filings
FROM current_filings
WHERE withdrawn IS NOT TRUE
