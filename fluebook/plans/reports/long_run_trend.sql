-- Megatonnes at both ends of the period, and the change between them.
-- Uses: site_reports, sites
SELECT *, round(1e2 * (mt_2025 - mt_2013) / nullif(mt_2013, 0) * 1e1) / 1e1 AS pct_2013_2025
FROM (
    SELECT (SELECT round(sum(tonnes) / 1e6) FROM site_reports WHERE year = 2013) AS mt_2013,
        round(sum(tonnes) / 1e6) AS mt_2025
    FROM sites
)
