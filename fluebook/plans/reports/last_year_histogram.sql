-- Sites by their last emitting year.
-- Uses: sites
SELECT last_year AS year, count(*) AS n FROM sites GROUP BY ALL HAVING year >= 2013 AND year <= 2024
