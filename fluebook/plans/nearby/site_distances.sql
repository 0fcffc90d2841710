-- Both directions of every pair of sites within 25 km, by the haversine formula.
-- Uses: sites
WITH on_globe AS (
    SELECT installation_id, lat, lon FROM sites WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT a.installation_id AS origin, b.installation_id AS target,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
FROM on_globe AS a JOIN on_globe AS b ON b.lat BETWEEN a.lat - 0.23 AND a.lat + 0.23
WHERE origin <> target AND km <= 25
