-- The inventory by the register's country codes.
-- Uses: indicators
SELECT CASE geo WHEN 'EL' THEN 'GR' WHEN 'UK' THEN 'GB' ELSE geo END AS country, value AS inventory_mt
FROM indicators
WHERE file_name = 'ghg_2023.json' AND length(geo) = 2
QUALIFY row_number() OVER (PARTITION BY country ORDER BY geo = country) = 1
