-- Every edge of every region.
-- Uses: region_rings
SELECT nuts_id, part, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT nuts_id, part, ring_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM region_rings)
