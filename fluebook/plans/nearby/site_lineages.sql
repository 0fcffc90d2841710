-- The successors of closed sites, followed to the end.
-- Uses: sites, site_distances
WITH RECURSIVE candidates AS (
    SELECT origin, target
    FROM site_distances JOIN sites AS a ON a.installation_id = origin JOIN sites AS b ON b.installation_id = target
    WHERE km <= 0.5 AND a.closed AND a.sector = b.sector AND b.first_year = a.last_year::BIGINT + 1
    QUALIFY km <= min(km) OVER (PARTITION BY origin) + 1e-6
), successors AS MATERIALIZED (
    SELECT origin, min(target) AS successor_id FROM candidates GROUP BY origin
), walked(installation_id, reached, hops) AS (
    SELECT installation_id, installation_id, 0
    FROM sites
    WHERE closed AND last_year IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    UNION ALL
    SELECT installation_id, successor_id, hops + 1 FROM walked JOIN successors ON origin = reached
)
SELECT walked.installation_id, min(reached) FILTER (walked.hops = 1) AS successor_id,
    arg_max(reached, walked.hops) AS final_id, arg_max(status, walked.hops) AS final_status, max(walked.hops) AS hops
FROM walked JOIN sites ON sites.installation_id = reached
GROUP BY walked.installation_id
