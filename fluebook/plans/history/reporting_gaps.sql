-- Pauses between two emitting years.
-- Uses: site_years
WITH steps AS (
    SELECT installation_id, try(year + 1) AS gap_start, lead(year) OVER site - 1 AS gap_end,
        tonnes AS tonnes_before, lead(tonnes) OVER site AS tonnes_after
    FROM site_years
    WHERE tonnes > 0
    WINDOW site AS (PARTITION BY installation_id ORDER BY year)
)
SELECT steps.installation_id, gap_start, gap_end, count(*) FILTER (tonnes = 0)::INTEGER AS zero_years,
    count(*) FILTER (excluded) > 0 AS any_excluded, tonnes_before, tonnes_after
FROM steps
LEFT JOIN site_years ON site_years.installation_id = steps.installation_id AND year BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY ALL
