-- The coordinates and the region of each site under each repair.
-- Uses: stationary, region_assignment
-- Over: installations = repaired_entries
SELECT split_part(id, ' ', 1) AS repair, id[length(repair) + 2:] AS installation_id, lat, lon, nuts2
FROM region_assignment JOIN stationary ON stationary.installation_id = id
