-- One value per site and year that has rows.
-- Uses: site_reports
SELECT installation_id, year, max(tonnes) AS tonnes, max(allocation) FILTER (allocation > 0) AS allocation,
    bool_or(excluded) AS excluded
FROM site_reports
GROUP BY ALL
