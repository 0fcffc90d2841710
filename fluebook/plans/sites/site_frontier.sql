-- The sites that none of their sector beats on tonnes, change and shortfall, from comparing all pairs.
-- Uses: sites
WITH measured AS MATERIALIZED (
    SELECT installation_id, sector, tonnes AS tonnes_2025, change AS chg_pct,
        tonnes - coalesce(allocation, 0) AS shortfall_t
    FROM sites
    WHERE change IS NOT NULL
)
SELECT own.*, count(rival.sector) = 0 AS overall
FROM measured AS own
LEFT JOIN measured AS rival
    ON rival.tonnes_2025 >= own.tonnes_2025 AND rival.chg_pct >= own.chg_pct AND rival.shortfall_t >= own.shortfall_t
    AND (rival.tonnes_2025 > own.tonnes_2025 OR rival.chg_pct > own.chg_pct OR rival.shortfall_t > own.shortfall_t)
GROUP BY ALL
HAVING count(*) FILTER (rival.sector = own.sector) = 0
