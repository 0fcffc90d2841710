-- The counts, extent and area of every region.
-- Uses: region_edges
WITH rings AS (
    SELECT nuts_id, part, ring_no, count(*) AS n, min(x1) AS west, max(x1) AS east, min(y1) AS south,
        max(y1) AS north, abs(sum(x1 * y2 - x2 * y1)) / 2 AS area
    FROM region_edges
    GROUP BY ALL
), measures AS (
    SELECT nuts_id, count(DISTINCT part)::INTEGER AS n_polygons, count_if(ring_no > 1)::INTEGER AS n_holes,
        sum(n)::INTEGER AS n_positions, min(west) AS lon_min, max(east) AS lon_max, min(south) AS lat_min,
        max(north) AS lat_max, sum(if(ring_no = 1, area, -area)) AS area_deg2
    FROM rings
    GROUP BY ALL
)
SELECT nuts_id AS code, name_latn AS name, cntr_code AS country, measures.* EXCLUDE (nuts_id)
FROM region_shapes LEFT JOIN measures USING (nuts_id)
