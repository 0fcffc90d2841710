-- Each valid filing once.
SELECT DISTINCT *
FROM report_filings
WHERE period_year BETWEEN 2005 AND 2025 AND coalesce(verified_emissions, 0) >= -1 AND coalesce(allocation, 0) >= -1
