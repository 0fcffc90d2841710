-- Each sector's sites and megatonnes with their shares.
-- Uses: sites
SELECT sector, count(*) AS n, count(rank) AS n_2025,
    round(sum(tonnes) / 1e6 * 1e1) / 1e1 AS mt_2025,
    round(sum(tonnes_2024) / 1e6 * 1e1) / 1e1 AS mt_2024,
    round(1e2 * count(*) / sum(count(*)) OVER () * 1e1) / 1e1 AS pct_n,
    round(1e2 * sum(tonnes) / nullif(sum(sum(tonnes)) OVER (), 0) * 1e1) / 1e1 AS pct_mt
FROM sites
GROUP BY sector
