-- Revocations per year and the megatonnes last reported.
-- Uses: sites
SELECT revoked_year AS year, count(*) AS n, round(sum(last_tonnes) / 1e6 * 1e1) / 1e1 AS mt_last
FROM sites
GROUP BY ALL
HAVING year >= 2005 AND year <= 2026
