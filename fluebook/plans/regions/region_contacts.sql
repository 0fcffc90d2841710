-- For each site and region part near it: whether it is inside, and how far the boundary is.
-- Uses: stationary, region_edges
WITH boxes AS (
    SELECT nuts_id, part, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM region_edges
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT installation_id, lon, lat, nuts_id, part
    FROM stationary JOIN boxes ON lon BETWEEN west - 0.1 AND east + 0.1 AND lat BETWEEN south - 0.1 AND north + 0.1
), tested AS (
    SELECT installation_id, nuts_id, part,
        least(greatest(((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
            / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0), 0), 1) AS along,
        sqrt(pow(x1 + along * (x2 - x1) - lon, 2) + pow(y1 + along * (y2 - y1) - lat, 2)) AS gap,
        (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) / nullif(y2 - y1, 0) * (x2 - x1) AS crossed
    FROM candidates JOIN region_edges USING (nuts_id, part)
)
SELECT installation_id, nuts_id, part, min(gap) AS distance, count_if(crossed) % 2 = 1 AND distance > 1e-9 AS inside
FROM tested
GROUP BY installation_id, nuts_id, part
