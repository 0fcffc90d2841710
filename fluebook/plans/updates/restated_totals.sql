-- Each country's total as known at each month's end.
-- Uses: sites, valid_filings
WITH known AS (
    SELECT country, month, tonnes,
        CASE WHEN filing_id IS NULL THEN tonnes
            WHEN withdrawn IS NOT TRUE THEN nullif(verified_emissions, -1) END AS value
    FROM (SELECT *, printf('2026-%02d', unnest(range(5, 12))) AS month FROM sites) AS s
    LEFT JOIN (FROM valid_filings WHERE period_year = 2025) AS f
        ON f.registry_code = s.registry_code AND f.installation_identifier = s.installation_identifier
        AND strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') <= month
    QUALIFY row_number() OVER (PARTITION BY installation_id, month ORDER BY filed_at DESC, filing_id DESC) = 1
)
SELECT country, month, coalesce(sum(value), 0)::BIGINT AS tonnes_2025, count(*) FILTER (value > 0) AS n_emitting,
    count(*) FILTER (value IS DISTINCT FROM tonnes) AS n_restated,
    (tonnes_2025 - coalesce(sum(tonnes), 0))::BIGINT AS delta_t
FROM known
GROUP BY country, month
