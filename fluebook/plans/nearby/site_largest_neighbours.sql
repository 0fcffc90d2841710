-- The five largest emitters within 25 km of every site.
-- Uses: sites, site_distances
SELECT origin AS installation_id, (row_number() OVER (PARTITION BY origin ORDER BY rank))::INTEGER AS place,
    target AS neighbour_id, installation_name AS name, tonnes AS tonnes_2025, km
FROM site_distances JOIN sites ON sites.installation_id = target
WHERE tonnes > 0
QUALIFY place <= 5
