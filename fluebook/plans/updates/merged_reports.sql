-- The yearly rows after all filings.
-- Uses: current_filings
SELECT * FROM installation_years ANTI JOIN current_filings USING (registry_code, installation_identifier, period_year)
UNION ALL BY NAME
SELECT registry_code, installation_identifier, period_year, verified_emissions, allocation, excluded, filing_id
FROM current_filings
WHERE withdrawn IS NOT TRUE
