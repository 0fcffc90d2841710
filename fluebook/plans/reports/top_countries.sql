-- The ten countries with the most megatonnes as shown.
-- Uses: sites
SELECT country, count(*) AS n, round(sum(tonnes) / 1e6 * 1e1) / 1e1 AS mt_2025
FROM sites
GROUP BY ALL
ORDER BY -mt_2025, country
LIMIT 10
