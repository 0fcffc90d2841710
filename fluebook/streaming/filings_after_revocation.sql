-- Emissions filed within sixty days of an announced revocation.
SELECT DISTINCT update_id, filing_id, installation_id, period_year, verified_emissions
FROM register_updates JOIN report_filings USING (registry_code, installation_identifier)
WHERE permit_revocation_date IS NOT NULL AND removed IS NOT TRUE AND verified_emissions > 0 AND withdrawn IS NOT TRUE
    AND epoch_us(filed_at) - epoch_us(changed_at) BETWEEN 0 AND 60 * 86400e6
