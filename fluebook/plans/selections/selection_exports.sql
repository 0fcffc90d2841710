-- The rows of the site table for the members of every selection.
-- Uses: selection_members, site_table
SELECT selection_id, site_table.* FROM selection_members JOIN site_table ON id = installation_id
