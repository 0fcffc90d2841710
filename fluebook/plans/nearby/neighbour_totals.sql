-- The neighbours within 25 km of every site.
-- Uses: sites, site_distances
SELECT a.installation_id, count(target) AS n_neighbours, count(b.rank) AS n_emitting,
    coalesce(sum(b.tonnes), 0)::BIGINT AS neighbour_tonnes, arg_min(target, b.rank) AS largest_neighbour
FROM sites AS a
LEFT JOIN site_distances ON a.installation_id = origin
LEFT JOIN sites AS b ON b.installation_id = target
WHERE abs(a.lat) <= 90 AND abs(a.lon) <= 180
GROUP BY ALL
