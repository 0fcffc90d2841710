-- The cuts of each site's cheapest division into levels, from trying every division.
-- Uses: site_years
WITH RECURSIVE series AS MATERIALIZED (
    SELECT installation_id, list(year ORDER BY year) AS years, list(ln(tonnes) ORDER BY year) AS levels
    FROM site_years
    WHERE year BETWEEN 2013 AND 2025 AND tonnes > 0
    GROUP BY ALL
), divisions(installation_id, limits, cost) AS (
    SELECT installation_id, [0::BIGINT], -0.5::DOUBLE FROM series
    UNION ALL
    SELECT installation_id, limits || [stop],
        cost + 0.5 + (stop - limits[-1]) * list_var_pop(levels[limits[-1] + 1:stop])
    FROM (SELECT *, unnest(range(limits[-1] + 3, len(levels) + 1)) AS stop FROM divisions NATURAL JOIN series)
), cheapest AS (
    FROM divisions NATURAL JOIN series
    WHERE limits[-1] = len(levels)
    QUALIFY cost <= min(cost) OVER (PARTITION BY installation_id) + 1e-9
), chosen AS (
    FROM cheapest QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY len(limits), limits) = 1
)
SELECT installation_id, years[limits[k] + 1] AS year,
    (limits[k] - limits[k - 1])::INTEGER AS n_before, (limits[k + 1] - limits[k])::INTEGER AS n_after,
    exp(list_avg(levels[limits[k - 1] + 1:limits[k]])) AS before_t,
    exp(list_avg(levels[limits[k] + 1:limits[k + 1]])) AS after_t,
    100 * (after_t - before_t) / before_t AS step_pct
FROM (SELECT *, unnest(range(2, len(limits))) AS k FROM chosen)
