-- Each pair of sites within 25 km.
-- Uses: sites, site_distances
SELECT origin AS id_a, target AS id_b, km, a.country <> b.country AS cross_border
FROM site_distances JOIN sites AS a ON a.installation_id = origin JOIN sites AS b ON b.installation_id = target
WHERE origin < target
