-- Every selection's emissions and allocation year by year.
-- Uses: member_sites, site_years
SELECT selection_id, year, coalesce(sum(tonnes), 0)::BIGINT AS emitted_t, count(*) FILTER (tonnes > 0) AS n_emitting,
    if(year >= 2021, coalesce(sum(allocation), 0), NULL)::BIGINT AS allocated_t,
    allocated_t - emitted_t AS balance_t, 1e2 * allocated_t / nullif(emitted_t, 0) AS coverage_pct
FROM (SELECT selection_id, installation_id, unnest(range(2013, 2026))::INTEGER AS year FROM member_sites)
LEFT JOIN site_years USING (installation_id, year)
GROUP BY selection_id, year
