-- The number of sites in each status.
-- Uses: sites
SELECT status, count(*) AS n FROM sites GROUP BY ALL
