-- The sites with their regions.
-- Uses: sites, region_assignment
SELECT sites.*, nuts2 FROM sites JOIN region_assignment ON id = installation_id
