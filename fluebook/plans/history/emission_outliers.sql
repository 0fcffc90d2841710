-- Years far from their site's median.
-- Uses: site_years
SELECT installation_id, year, tonnes, median_t, tonnes / median_t AS ratio,
    if(tonnes > median_t, 'high', 'low') AS direction
FROM (
    SELECT *, quantile_cont(tonnes::DOUBLE, 0.5) OVER site AS median_t, count(*) OVER site AS n
    FROM site_years
    WHERE tonnes > 0
    WINDOW site AS (PARTITION BY installation_id)
)
WHERE n >= 5 AND (tonnes >= 20 * median_t OR 20 * tonnes <= median_t)
