-- The trend of the sites that emit in every year.
-- Uses: site_calendar
WITH sums AS (
    SELECT sector, year, count(*) FILTER (n = 13) AS n_sites, sum(tonnes) FILTER (n = 13)::BIGINT AS panel_t,
        sum(tonnes) AS all_t
    FROM (SELECT *, count(*) OVER (PARTITION BY installation_id) AS n FROM site_calendar WHERE tonnes > 0)
    GROUP BY ALL
)
SELECT sector, year, n_sites, panel_t,
    1e2 * panel_t / first(panel_t) OVER (PARTITION BY sector ORDER BY year) AS index_2013,
    1e2 * panel_t / all_t AS panel_share_pct
FROM sums
WHERE n_sites > 0
