-- The regions in use and the countries of the inventory.
-- Uses: region_assignment, region_statistics, national_inventory
SELECT 'region' AS kind, nuts_id AS code, name_latn AS name, cntr_code AS country, gdp AS gdp_meur_2023,
    population::BIGINT AS pop_2024
FROM region_shapes LEFT JOIN region_statistics ON nuts2 = nuts_id
WHERE nuts_id IN (SELECT nuts2 FROM region_assignment)
UNION ALL BY NAME
SELECT 'country' AS kind, country AS code, inventory_mt AS ghg_mt_2023 FROM national_inventory
