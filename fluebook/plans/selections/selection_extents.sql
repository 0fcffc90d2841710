-- The frame of every selection.
-- Uses: member_sites
SELECT selection_id, count(installation_id) AS n_sites, count(*) FILTER (tonnes >= 100000) AS n_drawn,
    min(lon) AS lon_min, max(lon) AS lon_max, min(lat) AS lat_min, max(lat) AS lat_max
FROM member_sites
GROUP BY ALL
