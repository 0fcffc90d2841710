-- What each operator loses in the phase-out.
-- Uses: sites, phaseout_schedule
WITH holders AS (
    SELECT holder, sum(allocation) FILTER (covered)::BIGINT AS covered_t,
        coalesce(sum(allocation) FILTER (NOT covered), 0)::BIGINT AS other_t,
        coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025, unnest(range(2025, 2035))::INTEGER AS year
    FROM (SELECT *, sector IN ('Cement & lime', 'Iron, steel & metals', 'Chemicals') AS covered FROM sites)
    WHERE holder IS NOT NULL
    GROUP BY holder
)
SELECT holder, covered_t, other_t, tonnes_2025, sum(covered_t * (1 - remaining))::DOUBLE AS lost_t,
    min(year) FILTER (other_t + covered_t * coalesce(remaining, 1) < tonnes_2025) AS first_short_year
FROM holders LEFT JOIN phaseout_schedule USING (year)
WHERE covered_t > 0
GROUP BY ALL
