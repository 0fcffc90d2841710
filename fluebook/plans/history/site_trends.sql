-- The Theil-Sen slope of each site.
-- Uses: site_calendar
WITH emitting AS (
    SELECT installation_id, year, tonnes::DOUBLE AS tonnes FROM site_calendar WHERE tonnes > 0
), slopes AS (
    SELECT installation_id, quantile_cont((b.tonnes - a.tonnes) / (b.year - a.year), 0.5) AS slope_t_per_year
    FROM emitting AS a JOIN emitting AS b USING (installation_id)
    WHERE a.year < b.year
    GROUP BY ALL
)
SELECT *, 1e2 * slope_t_per_year / median_t AS slope_pct
FROM (SELECT installation_id, count(*)::INTEGER AS n_years, quantile_cont(tonnes, 0.5) AS median_t
    FROM emitting GROUP BY ALL)
JOIN slopes USING (installation_id)
WHERE n_years >= 5
