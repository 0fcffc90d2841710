-- Filings that move the previous one by a tenth or more.
-- Uses: valid_filings
SELECT filing_id, registry_code, installation_identifier, period_year,
    lag(filing_id) OVER report AS previous_filing_id, lag(verified_emissions) OVER report AS previous_t,
    verified_emissions AS filed_t, 1e2 * (filed_t - previous_t) / previous_t AS change_pct
FROM valid_filings
WHERE verified_emissions > 0 AND withdrawn IS NOT TRUE
WINDOW report AS (PARTITION BY registry_code, installation_identifier, period_year ORDER BY filed_at, filing_id)
QUALIFY 10 * abs(filed_t - previous_t) >= previous_t
