-- Each emitter's rank overall, in its country and in its sector.
-- Uses: sites
SELECT installation_id, country, sector, tonnes AS tonnes_2025, rank AS overall_rank,
    row_number() OVER (PARTITION BY country ORDER BY rank) AS country_rank,
    row_number() OVER (PARTITION BY sector ORDER BY rank) AS sector_rank,
    count(*) OVER () AS overall_peers,
    count(*) OVER (PARTITION BY country) AS country_peers,
    count(*) OVER (PARTITION BY sector) AS sector_peers
FROM sites
WHERE tonnes > 0
