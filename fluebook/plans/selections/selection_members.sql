-- The members of every saved selection.
-- Uses: located_sites, outlined_sites
SELECT selection_id, installation_id
FROM saved_selections JOIN located_sites
    ON (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
    AND (coalesce(len(regions), 0) = 0 OR list_contains(regions, nuts2))
    AND (coalesce(len(holders), 0) = 0 OR list_contains(holders, holder))
    AND (coalesce(len(installation_ids), 0) = 0 OR list_contains(installation_ids, installation_id))
    AND (coalesce(len(sectors), 0) = 0 OR list_contains(sectors, sector))
    AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, status))
    AND (min_mt IS NULL OR tonnes / 1e6 >= min_mt)
WHERE coalesce(len(ring), 0) = 0
    OR (selection_id, installation_id)
        IN (SELECT (outline_id, installation_id) FROM outlined_sites WHERE kind = 'selection')
