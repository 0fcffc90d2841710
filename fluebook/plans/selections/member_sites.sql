-- Each selection with each of its sites; one row of nulls if it has none.
-- Uses: selection_members, located_sites
SELECT selection_id, located_sites.*
FROM saved_selections LEFT JOIN selection_members USING (selection_id) LEFT JOIN located_sites USING (installation_id)
