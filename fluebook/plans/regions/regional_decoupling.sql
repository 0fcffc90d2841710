-- Each region's change in emissions beside its change in product.
-- Uses: site_calendar, region_assignment, region_statistics
WITH regions AS (
    SELECT nuts2,
        coalesce(sum(tonnes) FILTER (tonnes > 0 AND year = 2013), 0)::BIGINT AS tonnes_2013,
        coalesce(sum(tonnes) FILTER (tonnes > 0 AND year = 2023), 0)::BIGINT AS tonnes_2023,
        coalesce(sum(tonnes) FILTER (tonnes > 0 AND year = 2013 AND revoked_year BETWEEN 2013 AND 2023), 0)::BIGINT
            AS closed_2013_t
    FROM site_calendar JOIN region_assignment ON id = installation_id
    WHERE nuts2 IS NOT NULL
    GROUP BY ALL
)
SELECT regions.*, 1e2 * (tonnes_2023 - tonnes_2013) / nullif(tonnes_2013, 0) AS emissions_pct,
    if(gdp > 0 AND gdp_2013 > 0, 1e2 * (gdp - gdp_2013) / gdp_2013, NULL) AS gdp_pct,
    CASE
        WHEN emissions_pct + gdp_pct IS NULL THEN 'unknown'
        WHEN gdp_pct <= 0 THEN 'no_growth'
        WHEN emissions_pct < 0 THEN 'absolute'
        WHEN emissions_pct < gdp_pct THEN 'relative'
        ELSE 'coupled'
    END AS verdict
FROM regions LEFT JOIN region_statistics USING (nuts2)
