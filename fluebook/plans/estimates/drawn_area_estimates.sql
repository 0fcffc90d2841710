-- The size, population and GDP of every drawn area, from slicing it and each region into trapezoids.
-- An overlay is an area with one region, or with none for the area's own size.
-- Uses: drawn_area_figures, region_edges, region_statistics
WITH drawn AS MATERIALIZED (
    SELECT area_id, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
    FROM (
        SELECT area_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
        FROM drawn_areas
        WHERE len(ring) >= 3 AND len(list_filter(ring, lambda v: isfinite(v.lon + v.lat))) = len(ring)
    )
), overlays AS MATERIALIZED (
    SELECT row_number() OVER () AS number, *
    FROM (
        SELECT area_id, nuts_id
        FROM (SELECT area_id, min(x1) AS w, max(x1) AS e, min(y1) AS s, max(y1) AS n FROM drawn GROUP BY ALL) AS a
        JOIN (SELECT nuts_id, min(x1) AS w, max(x1) AS e, min(y1) AS s, max(y1) AS n FROM region_edges GROUP BY ALL)
            AS b ON a.w < b.e AND b.w < a.e AND a.s < b.n AND b.s < a.n
        UNION ALL SELECT area_id, NULL FROM drawn_areas
    )
), edges AS MATERIALIZED (
    SELECT number, is_drawn, least(x1, x2) AS west, greatest(x1, x2) AS east, x1, y1, (y2 - y1) / (x2 - x1) AS slope
    FROM (
        SELECT *, true AS is_drawn FROM overlays JOIN drawn USING (area_id)
        UNION ALL BY NAME SELECT *, false AS is_drawn FROM overlays JOIN region_edges USING (nuts_id)
    )
    WHERE x1 != x2
), cuts AS (
    SELECT number, unnest([west, east]) AS x FROM edges
    UNION
    SELECT number, a.x1 + (b.y1 + b.slope * (a.x1 - b.x1) - a.y1) / (a.slope - b.slope) AS x
    FROM edges AS a JOIN edges AS b USING (number)
    WHERE a.is_drawn AND a.slope != b.slope AND x > greatest(a.west, b.west) AND x < least(a.east, b.east)
), heights AS (
    SELECT number, x, width, is_drawn, y1 + slope * (x - x1 + width / 2) AS height
    FROM (SELECT *, lead(x) OVER (PARTITION BY number ORDER BY x) - x AS width FROM cuts) JOIN edges USING (number)
    WHERE west <= x AND x < east
), trapezoids AS (
    SELECT number, width * (lead(height) OVER upward - height) AS area,
        sum(is_drawn::INTEGER) OVER upward % 2 = 1 AS in_drawn,
        sum((NOT is_drawn)::INTEGER) OVER upward % 2 = 1 AS in_region
    FROM heights
    WINDOW upward AS (PARTITION BY number, x ORDER BY height ROWS UNBOUNDED PRECEDING)
), covered AS MATERIALIZED (
    SELECT area_id, nuts_id, sum(area) AS area
    FROM trapezoids JOIN overlays USING (number)
    WHERE in_drawn AND (in_region OR nuts_id IS NULL)
    GROUP BY ALL
), wholes AS (
    SELECT nuts_id, sum(if(ring_no = 1, area, -area)) AS whole
    FROM (SELECT nuts_id, part, ring_no, abs(sum(x1 * y2 - x2 * y1)) / 2 AS area FROM region_edges GROUP BY ALL)
    GROUP BY ALL
), shared_out AS (
    SELECT area_id, count(*) AS n_regions, sum(area) AS covered_deg2,
        if(count(population) = count(*), sum(area / whole * population), NULL) AS est_pop_2024,
        if(count(gdp) = count(*), sum(area / whole * gdp), NULL) AS est_gdp_meur_2023
    FROM covered JOIN wholes USING (nuts_id) LEFT JOIN region_statistics ON nuts2 = nuts_id
    WHERE area > 1e-9
    GROUP BY ALL
)
SELECT area_id, coalesce(area, 0) AS area_deg2, coalesce(n_regions, 0) AS n_regions,
    coalesce(covered_deg2, 0) AS covered_deg2, tonnes_2025, est_pop_2024, est_gdp_meur_2023,
    tonnes_2025 / nullif(est_pop_2024, 0) AS est_t_per_capita,
    tonnes_2025 / nullif(est_gdp_meur_2023, 0) AS est_t_per_meur
FROM drawn_area_figures
LEFT JOIN (FROM covered WHERE nuts_id IS NULL) USING (area_id)
LEFT JOIN shared_out USING (area_id)
