-- The free allocation and the sites in surplus.
-- Uses: sites
SELECT round(sum(allocation) / 1e6 * 1e1) / 1e1 AS alloc_mt, count(allocation) AS installations_with_allocation,
    count(rank) FILTER (allocation > tonnes) AS installations_surplus
FROM sites
