-- The sites' share of each national inventory.
-- Uses: site_calendar, national_inventory
SELECT *, 1e2 * tonnes_2023 / 1e6 / nullif(inventory_mt, 0) AS share_pct
FROM (SELECT country, coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2023 FROM site_calendar WHERE year = 2023 GROUP BY ALL)
LEFT JOIN national_inventory USING (country)
