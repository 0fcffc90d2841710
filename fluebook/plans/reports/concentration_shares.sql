-- The share that the largest sites hold.
-- Uses: sites
SELECT top_n, round(1e2 * sum(tonnes) FILTER (rank <= top_n) / sum(tonnes) * 1e1) / 1e1 AS share_pct
FROM (SELECT rank, tonnes, unnest([20, 100, 500, 1000, 2000, 4000]) AS top_n FROM sites WHERE tonnes > 0)
GROUP BY ALL
