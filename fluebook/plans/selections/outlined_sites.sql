-- The sites strictly inside each drawn area and each selection's ring.
-- Uses: sites
WITH outlines AS (
    SELECT *, list_transform(ring, lambda v: v.lon) AS xs, list_transform(ring, lambda v: v.lat) AS ys
    FROM (
        SELECT 'area' AS kind, area_id AS outline_id, ring FROM drawn_areas
        UNION ALL SELECT 'selection', selection_id, ring FROM saved_selections
    )
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda v: isfinite(v.lon + v.lat))) = len(ring)
), edges AS (
    SELECT kind, outline_id, unnest(xs) AS x1, unnest(ys) AS y1, unnest(xs[2:] || xs[:1]) AS x2,
        unnest(ys[2:] || ys[:1]) AS y2
    FROM outlines
), candidates AS MATERIALIZED (
    SELECT kind, outline_id, installation_id, lon, lat
    FROM sites JOIN outlines ON lon BETWEEN list_min(xs) AND list_max(xs) AND lat BETWEEN list_min(ys) AND list_max(ys)
), tested AS (
    SELECT kind, outline_id, installation_id,
        least(greatest(((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
            / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0), 0), 1) AS along,
        sqrt(pow(x1 + along * (x2 - x1) - lon, 2) + pow(y1 + along * (y2 - y1) - lat, 2)) AS gap,
        (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) / nullif(y2 - y1, 0) * (x2 - x1) AS crossed
    FROM candidates JOIN edges USING (kind, outline_id)
)
SELECT kind, outline_id, installation_id FROM tested GROUP BY ALL HAVING count_if(crossed) % 2 = 1 AND min(gap) > 1e-9
