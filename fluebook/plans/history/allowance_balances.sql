-- Each site's running balance of allowances.
-- Uses: site_calendar
WITH years AS (
    SELECT installation_id, year, coalesce(allocation, 0) AS got, greatest(tonnes, 0) AS used,
        (sum(got - used) OVER (PARTITION BY installation_id ORDER BY year))::BIGINT AS running
    FROM site_calendar
)
SELECT installation_id, sum(got)::BIGINT AS allocated_t, sum(used)::BIGINT AS emitted_t,
    arg_max(running, year) AS balance_t, max(running) AS peak_t, first(year ORDER BY running DESC, year) AS peak_year,
    min(year) FILTER (running < 0) AS first_deficit_year, count_if(used > 0 AND got > used)::INTEGER AS surplus_years
FROM years
GROUP BY ALL
HAVING allocated_t + emitted_t > 0
