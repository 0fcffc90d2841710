-- The sites that differ between the snapshot and the merged tables.
-- Uses: sites, refreshed_sites
SELECT installation_id,
    CASE WHEN a.status IS NULL THEN 'added' WHEN b.status IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind,
    list_filter([
        if(a.holder IS DISTINCT FROM b.holder, 'account_holder', NULL),
        if(a.activity_type_code IS DISTINCT FROM b.activity_type_code, 'activity_code', NULL),
        if(a.tonnes_2024 IS DISTINCT FROM b.tonnes_2024, 'em_2024_t', NULL),
        if(a.tonnes IS DISTINCT FROM b.tonnes, 'em_2025_t', NULL),
        if(a.last_year IS DISTINCT FROM b.last_year, 'em_last_year', NULL),
        if(a.installation_name IS DISTINCT FROM b.installation_name, 'installation_name', NULL),
        if(a.lat IS DISTINCT FROM b.lat, 'lat', NULL),
        if(a.lon IS DISTINCT FROM b.lon, 'lon', NULL),
        if(a.permit_revocation_date IS DISTINCT FROM b.permit_revocation_date, 'permit_revocation_date', NULL)
    ], lambda field: field IS NOT NULL AND a.status || b.status IS NOT NULL) AS changed_fields,
    a.status AS old_status, b.status AS new_status, a.tonnes AS old_tonnes, b.tonnes AS new_tonnes,
    coalesce(b.tonnes, 0) - coalesce(a.tonnes, 0) AS delta_t
FROM sites AS a FULL JOIN refreshed_sites AS b USING (installation_id)
WHERE change_kind <> 'changed' OR len(changed_fields) > 0
