-- The twenty largest emitters.
-- Uses: sites
SELECT rank, installation_name AS name, holder, country, city, sector,
    round(tonnes / 1e6 * 1e2) / 1e2 AS mt_2025, round(change * 1e1) / 1e1 AS chg, lat, lon
FROM sites
WHERE rank <= 20
