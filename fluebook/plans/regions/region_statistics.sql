-- Product and inhabitants by code.
-- Uses: indicators
SELECT geo AS nuts2, max(value) FILTER (file_name = 'gdp_2023.json') AS gdp,
    max(value) FILTER (file_name = 'gdp_2013.json') AS gdp_2013,
    max(value) FILTER (file_name = 'pop_2024.json') AS population
FROM indicators
GROUP BY ALL
