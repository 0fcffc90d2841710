-- The key figures of every drawn area.
-- Uses: sites, outlined_sites
SELECT area_id, count(installation_id) AS n_sites, count(rank) AS n_emitting, count(*) FILTER (closed) AS n_closed,
    coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025, coalesce(sum(allocation), 0)::BIGINT AS allocated_t,
    arg_min(installation_id, rank) AS largest_site
FROM drawn_areas
LEFT JOIN outlined_sites ON kind = 'area' AND outline_id = area_id
LEFT JOIN sites USING (installation_id)
GROUP BY ALL
