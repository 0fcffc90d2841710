-- The sites of the merged tables.
-- Uses: sites
-- Over: installations = merged_register, installation_years = merged_reports
FROM sites
