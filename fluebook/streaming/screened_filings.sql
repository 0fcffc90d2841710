-- The verdict on each filing.
SELECT DISTINCT filing_id, registry_code, installation_identifier, period_year, CASE
    WHEN period_year NOT BETWEEN 2005 AND 2025 THEN 'bad_year'
    WHEN verified_emissions < -1 OR allocation < -1 THEN 'negative_amount'
    ELSE 'accepted'
END AS verdict, installation_id IS NOT NULL AS known
FROM report_filings LEFT JOIN installations USING (registry_code, installation_identifier)
