-- The figures of every map tile with sites, at each zoom.
-- Uses: sites
WITH placed AS (
    SELECT zoom::INTEGER AS zoom, tonnes, pow(2, zoom) AS n, n * (lon + 180) / 360 AS across,
        n * (1 - ln(tan(pi() / 4 + radians(lat) / 2)) / pi()) / 2 AS down
    FROM (SELECT *, unnest(range(9)) AS zoom FROM sites WHERE abs(lat) <= 85 AND abs(lon) <= 180)
)
SELECT zoom, least(if(abs(across - round(across)) <= 1e-9, round(across), floor(across)), n - 1)::INTEGER AS x,
    if(abs(down - round(down)) <= 1e-9, round(down), floor(down))::INTEGER AS y,
    count(*) AS n_sites, count(*) FILTER (tonnes > 0) AS n_emitting, coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025,
    count(*) FILTER (zoom = 8 OR tonnes >= 100000) AS n_drawn
FROM placed
GROUP BY ALL
