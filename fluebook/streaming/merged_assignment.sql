-- The region of every site of the merged register.
-- Uses: region_assignment
-- Over: installations = merged_register
FROM region_assignment
