-- The last valid filing of each report.
-- Uses: valid_filings
SELECT *, count(*) OVER report AS n_filings
FROM valid_filings
WINDOW report AS (PARTITION BY registry_code, installation_identifier, period_year)
QUALIFY row_number() OVER (report ORDER BY filed_at DESC, filing_id DESC) = 1
