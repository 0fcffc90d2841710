-- Every selection's free allocation through the phase-out.
-- Uses: member_sites, phaseout_schedule
SELECT selection_id, year, coalesce(sum(allocation), 0)::BIGINT AS allocated_2025_t,
    coalesce(sum(allocation) FILTER (covered), 0)::BIGINT AS covered_t, coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025,
    coalesce(sum(allocation * if(covered, remaining, 1)), 0)::DOUBLE AS projected_t,
    1e2 * projected_t / nullif(tonnes_2025, 0) AS coverage_pct
FROM (
    SELECT *, sector IN ('Cement & lime', 'Iron, steel & metals', 'Chemicals') AS covered,
        unnest(range(2026, 2035))::INTEGER AS year
    FROM member_sites
)
JOIN phaseout_schedule USING (year)
GROUP BY selection_id, year
