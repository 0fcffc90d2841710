-- Each sector's allocation and emissions.
-- Uses: sites
SELECT sector, round(sum(allocation) / 1e6 * 1e1) / 1e1 AS alloc_mt, round(sum(tonnes) / 1e6 * 1e1) / 1e1 AS em_mt
FROM sites
GROUP BY ALL
