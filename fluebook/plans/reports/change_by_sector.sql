-- Each sector against its baseline, over the same sites.
-- Uses: sites
SELECT sector, n, round(base / 1e6 * 1e1) / 1e1 AS base_mt, round(now / 1e6 * 1e1) / 1e1 AS mt_2025,
    round(1e2 * (now - base) / base * 1e1) / 1e1 AS chg_pct, round((now - base) / 1e6 * 1e1) / 1e1 AS delta_mt
FROM (
    SELECT sector, count(*) AS n, sum(baseline) AS base, sum(tonnes) AS now
    FROM sites
    WHERE change IS NOT NULL
    GROUP BY ALL
)
