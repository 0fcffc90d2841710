-- What the updates did to each installation's region.
-- Uses: latest_updates, region_assignment, merged_assignment
SELECT installation_id, update_id, now.id IS NOT NULL AS is_site, now.nuts2, before.nuts2 AS previous_nuts2,
    now.nuts2 IS DISTINCT FROM before.nuts2 AS region_changed
FROM latest_updates
LEFT JOIN merged_assignment AS now ON now.id = installation_id
LEFT JOIN region_assignment AS before ON before.id = installation_id
