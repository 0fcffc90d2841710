-- The region of every site.
-- Uses: stationary, region_contacts
WITH found AS (
    SELECT installation_id, min(nuts_id) FILTER (inside) AS containing,
        min(nuts_id) FILTER (least_distance < 5e-2 AND distance <= least_distance + 1e-9) AS nearest
    FROM (SELECT *, min(distance) OVER (PARTITION BY installation_id) AS least_distance FROM region_contacts)
    GROUP BY ALL
)
SELECT installation_id AS id, coalesce(containing, nearest) AS nuts2,
    if(containing IS NULL AND nearest IS NOT NULL, 'nearest_5km', 'inside') AS nuts2_method
FROM stationary LEFT JOIN found USING (installation_id)
WHERE lat IS NOT NULL AND lon IS NOT NULL
