-- The extract built afresh from the merged tables.
-- Uses: site_extract
-- Over: installations = merged_register, installation_years = merged_reports
FROM site_extract
