-- Each year's exits by reason.
-- Uses: sites, site_years
WITH exits AS (
    SELECT last_year AS year, closed, EXISTS (
        FROM site_years AS later
        WHERE later.installation_id = sites.installation_id AND later.year > sites.last_year AND later.excluded
    ) AS opted_out
    FROM sites
)
SELECT year, count(closed) AS total, count(*) FILTER (closed) AS revoked,
    count(*) FILTER (NOT closed AND opted_out) AS excluded_later,
    count(*) FILTER (NOT closed AND NOT opted_out) AS unexplained
FROM (SELECT unnest(range(2013, 2025))::INTEGER AS year) LEFT JOIN exits USING (year)
GROUP BY ALL
