-- The register after all updates.
-- Uses: latest_updates
SELECT * FROM installations ANTI JOIN latest_updates USING (installation_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, removed) FROM latest_updates WHERE removed IS NOT TRUE
