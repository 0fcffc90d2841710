-- Stationary installations with their coordinates read as numbers.
SELECT *,
    CASE WHEN regexp_full_match(lat_ets_verified, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(lat_ets_verified AS DOUBLE)) THEN try_cast(lat_ets_verified AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon_ets_verified, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(lon_ets_verified AS DOUBLE)) THEN try_cast(lon_ets_verified AS DOUBLE) END AS lon
FROM installations
WHERE universo_estacionarias
