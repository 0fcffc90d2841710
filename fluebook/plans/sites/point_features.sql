-- The emitters as map points.
-- Uses: site_table
SELECT id, lon, lat, name AS n, holder AS h, country AS c, mt_2025 AS mt, sqrt(mt_2025 / max(mt_2025) OVER ()) AS r,
    if(chg IS NULL, -999, least(greatest(chg, -50), 50)) AS chg
FROM site_table
WHERE mt_2025 > 0 AND lat <> 0 AND lon <> 0
