-- A stand-in register with one entry for each site and repair of its coordinates.
-- Uses: stationary
SELECT repair || ' ' || installation_id AS installation_id, true AS universo_estacionarias,
    new_lat::VARCHAR AS lat_ets_verified, new_lon::VARCHAR AS lon_ets_verified
FROM (
    SELECT installation_id, unnest(['swap', 'negate_lat', 'negate_lon']) AS repair,
        unnest([lon, -lat, lat]) AS new_lat, unnest([lat, lon, -lon]) AS new_lon
    FROM stationary
)
