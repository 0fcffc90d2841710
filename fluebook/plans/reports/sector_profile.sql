-- Each sector's counts and bounding box.
-- Uses: sites
SELECT replace(sector, 'heat', 'heat (combustion)') AS sector, count(*) AS n_installations,
    count(last_year) AS n_with_emissions, round(sum(last_tonnes) / 1e6 * 1e1) / 1e1 AS mt_co2_last_year,
    round(min(lat) * 1e2) / 1e2 AS lat_min, round(max(lat) * 1e2) / 1e2 AS lat_max,
    round(min(lon) * 1e2) / 1e2 AS lon_min, round(max(lon) * 1e2) / 1e2 AS lon_max,
    count(*) - count(lat + lon) AS n_null_coord
FROM sites
GROUP BY 1
