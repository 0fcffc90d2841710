-- All combinations of country, sector and year.
-- Uses: site_calendar
SELECT coalesce(c.country, '*') AS country, coalesce(c.sector, '*') AS sector, coalesce(c.year, 0) AS year,
    sum(c.tonnes)::BIGINT AS tonnes, coalesce(sum(allocation), 0)::BIGINT AS allocated_t,
    count(DISTINCT installation_id) AS n_sites, count(DISTINCT holder) AS n_operators
FROM site_calendar AS c
WHERE c.tonnes > 0
GROUP BY CUBE (c.country, c.sector, c.year)
HAVING n_sites > 0
