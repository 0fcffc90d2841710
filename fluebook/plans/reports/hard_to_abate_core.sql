-- Cement, metals and refineries together.
-- Uses: sites
SELECT count(*) AS installations, round(sum(tonnes) / 1e6 * 1e1) / 1e1 AS mt_2025,
    round(sum(baseline) FILTER (tonnes > 0) / 1e6 * 1e1) / 1e1 AS base_mt_same_sites,
    round(sum(tonnes) FILTER (tonnes > 0 AND baseline > 0) / 1e6 * 1e1) / 1e1 AS mt_2025_same_sites,
    round(1e2 * (mt_2025_same_sites - base_mt_same_sites) / nullif(base_mt_same_sites, 0) * 1e1) / 1e1
        AS chg_pct_same_sites
FROM sites
WHERE sector IN ('Cement & lime', 'Iron, steel & metals', 'Refineries & coke')
