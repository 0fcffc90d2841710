-- Each site's sector, status, revocation year and rank.
-- Uses: sites
SELECT installation_id, sector, status, revoked_year, rank FROM sites
