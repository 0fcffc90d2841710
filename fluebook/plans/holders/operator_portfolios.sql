-- What each operator of record holds.
-- Uses: sites
SELECT holder, count(*) AS n_sites, count(DISTINCT country) AS n_countries, count(*) FILTER (closed) AS n_closed,
    coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025, coalesce(sum(allocation), 0)::BIGINT AS allocated_t,
    1e2 * (sum(tonnes) FILTER (change IS NOT NULL) - sum(baseline) FILTER (tonnes > 0))
        / sum(baseline) FILTER (tonnes > 0) AS chg_pct,
    arg_min(installation_id, rank) AS largest_site, row_number() OVER (ORDER BY tonnes_2025 DESC, holder) AS place
FROM sites
WHERE holder IS NOT NULL
GROUP BY holder
