-- Emitters chained by steps of at most 2 km.
-- Uses: sites, site_distances
WITH RECURSIVE taken AS MATERIALIZED (
    SELECT installation_id, tonnes, rank FROM sites WHERE tonnes > 0 AND abs(lat) <= 90 AND abs(lon) <= 180
), links AS MATERIALIZED (
    SELECT origin, target FROM site_distances WHERE km <= 2 AND target IN (SELECT installation_id FROM taken)
), reached(installation_id, other) AS (
    SELECT installation_id, installation_id FROM taken
    UNION
    SELECT installation_id, target FROM reached JOIN links ON origin = other
)
SELECT reached.installation_id, min(other) AS cluster_id, count(*) AS cluster_sites,
    sum(tonnes)::BIGINT AS cluster_tonnes, arg_min(other, rank) AS anchor_id
FROM reached JOIN taken ON taken.installation_id = other
GROUP BY ALL
