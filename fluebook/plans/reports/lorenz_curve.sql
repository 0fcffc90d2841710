-- The cumulative share of emissions against the share of emitters.
-- Uses: sites
SELECT rank, round(1e2 * rank / max(rank) OVER () * 1e2) / 1e2 AS pct_installations,
    round(1e2 * sum(tonnes) OVER (ORDER BY rank) / sum(tonnes) OVER () * 1e2) / 1e2 AS pct_co2
FROM sites
WHERE tonnes > 0
QUALIFY rank <= 20 OR rank % 50 = 0 OR rank = max(rank) OVER ()
