-- Emitters by the nearest of the 25 hexagon centres around them.
-- Uses: sites
WITH projected AS (
    SELECT installation_id, tonnes, rank, 6371 * radians(lon) AS x, 6371 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y,
        round(y / 14 / sqrt(3))::INTEGER + unnest([-2, -1, 0, 1, 2]) AS r
    FROM sites
    WHERE tonnes > 0 AND abs(lat) <= 85 AND abs(lon) <= 180
), nearest AS (
    SELECT *, sqrt(pow(x - 28 * (q + r / 2), 2) + pow(y - 14 * sqrt(3) * r, 2)) AS distance
    FROM (SELECT *, round(x / 28 - r / 2)::INTEGER + unnest([-2, -1, 0, 1, 2]) AS q FROM projected)
    QUALIFY distance <= min(distance) OVER (PARTITION BY installation_id) + 1e-9
), hexagons AS (
    SELECT q, r, count(*) AS n_sites, sum(tonnes)::BIGINT AS tonnes_2025, arg_min(installation_id, rank) AS largest_site
    FROM (FROM nearest QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY q, r) = 1)
    GROUP BY ALL
)
SELECT a.*, coalesce(sum(b.tonnes_2025), 0)::BIGINT AS surrounding_tonnes
FROM hexagons AS a
LEFT JOIN hexagons AS b ON abs(a.q - b.q) + abs(a.r - b.r) + abs(a.q + a.r - b.q - b.r) = 2
GROUP BY ALL
