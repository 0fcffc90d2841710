-- How many sites got a region, and which regions in use lack statistics.
-- Uses: region_assignment, region_statistics
SELECT count(*) AS installations, count(nuts2) AS assigned,
    count(*) FILTER (nuts2_method <> 'inside') AS assigned_by_nearest, count(DISTINCT nuts2) AS regions_in_use,
    coalesce(list_sort(list_distinct(list(nuts2) FILTER (gdp IS NULL))), []) AS regions_missing_gdp,
    coalesce(list_sort(list_distinct(list(nuts2) FILTER (population IS NULL))), []) AS regions_missing_pop
FROM region_assignment LEFT JOIN region_statistics USING (nuts2)
