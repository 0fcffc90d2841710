-- Free allocation per country and sector through the phase-out.
-- Uses: sites, phaseout_schedule
SELECT country, sector, year, sector IN ('Cement & lime', 'Iron, steel & metals', 'Chemicals') AS covered,
    if(covered, remaining, 1)::DOUBLE AS factor, allocated_2025_t, tonnes_2025,
    allocated_2025_t * factor AS projected_t, 1e2 * projected_t / nullif(tonnes_2025, 0) AS coverage_pct
FROM (
    SELECT country, sector, coalesce(sum(allocation), 0)::BIGINT AS allocated_2025_t,
        coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025, unnest(range(2026, 2035))::INTEGER AS year
    FROM sites
    GROUP BY country, sector
)
JOIN phaseout_schedule USING (year)
