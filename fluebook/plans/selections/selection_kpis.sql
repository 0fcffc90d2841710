-- The answer card of every selection.
-- Uses: sites, site_years, member_sites, region_statistics, national_inventory
WITH sums AS (
    SELECT selection_id, count(installation_id) AS n_sites, count(*) FILTER (closed) AS n_closed,
        coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025, coalesce(sum(allocation), 0)::BIGINT AS allocated_t,
        coalesce(sum(tonnes_2023), 0) AS all_2023,
        1e2 * (sum(tonnes) FILTER (change IS NOT NULL) - sum(baseline) FILTER (tonnes > 0))
            / sum(baseline) FILTER (tonnes > 0) AS chg_pct
    FROM member_sites
    LEFT JOIN (SELECT installation_id, tonnes AS tonnes_2023 FROM site_years WHERE year = 2023) USING (installation_id)
    GROUP BY ALL
)
SELECT selection_id, n_sites, n_closed, tonnes_2025, allocated_t,
    1e2 * tonnes_2025 / (SELECT nullif(sum(tonnes), 0) FROM sites) AS share_pct,
    1e2 * allocated_t / nullif(tonnes_2025, 0) AS coverage_pct, chg_pct,
    tonnes_2025 / nullif(population, 0) AS t_per_capita, tonnes_2025 / nullif(gdp, 0) AS t_per_meur,
    1e2 * all_2023 / 1e6 / nullif(inventory_mt, 0) AS national_share_pct
FROM sums
JOIN saved_selections USING (selection_id)
LEFT JOIN region_statistics ON len(regions) = 1 AND nuts2 = regions[1]
LEFT JOIN national_inventory ON len(countries) = 1 AND country = countries[1]
