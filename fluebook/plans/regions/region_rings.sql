-- Every outline and hole of the readable regions, as lists of [lon, lat].
WITH parsed AS (
    SELECT nuts_id, CASE try(geometry_json ->> 'type')
        WHEN 'Polygon' THEN [try_cast(try(geometry_json -> 'coordinates') AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(try(geometry_json -> 'coordinates') AS DOUBLE[][][][])
    END AS polygons
    FROM region_shapes
), parts AS (
    SELECT nuts_id, generate_subscripts(polygons, 1) AS part, unnest(polygons) AS rings
    FROM parsed
    WHERE len(list_filter(flatten(flatten(polygons)), lambda p: p[1] + p[2] IS NULL)) = 0
)
SELECT nuts_id, part, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM parts
