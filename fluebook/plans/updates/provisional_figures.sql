-- First figures for 2026 per country and sector, from each installation's last delivered line.
-- Uses: sites, report_file_lines
WITH counting AS (
    SELECT registry_code, installation_identifier, verified_emissions AS provisional
    FROM report_file_lines JOIN report_files USING (file_name)
    WHERE problem IS NULL AND period_year = 2026
    QUALIFY row_number() OVER (
        PARTITION BY registry_code, installation_identifier ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT country, sector, count(provisional) AS n_reported, coalesce(sum(provisional), 0)::BIGINT AS tonnes_2026,
    count(*) FILTER (status = 'reporting') AS n_expected,
    count(*) FILTER (status = 'reporting' AND provisional IS NULL) AS n_missing,
    count(*) FILTER (tonnes > 0 AND provisional > 0) AS n_same,
    coalesce(sum(tonnes) FILTER (tonnes > 0 AND provisional > 0), 0)::BIGINT AS same_2025_t,
    coalesce(sum(provisional) FILTER (tonnes > 0 AND provisional > 0), 0)::BIGINT AS same_2026_t,
    1e2 * (same_2026_t - same_2025_t) / nullif(same_2025_t, 0) AS chg_pct,
    1e2 * same_2025_t / sum(tonnes) FILTER (tonnes > 0) AS compared_pct
FROM sites LEFT JOIN counting USING (registry_code, installation_identifier)
GROUP BY country, sector
