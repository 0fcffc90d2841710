-- Each valid filing with the register entry that was in force when it was filed.
-- Uses: valid_filings
WITH entries AS (
    FROM register_updates UNION ALL BY NAME FROM installations
)
SELECT filing_id, f.registry_code, f.installation_identifier, period_year, installation_id, update_id,
    account_holder_name AS holder, CASE
        WHEN installation_id IS NULL THEN 'unknown'
        WHEN removed THEN 'removed'
        WHEN permit_revocation_date IS NOT NULL THEN 'revoked'
        ELSE 'active'
    END AS standing
FROM valid_filings AS f
LEFT JOIN entries AS e ON e.registry_code = f.registry_code AND e.installation_identifier = f.installation_identifier
    AND coalesce(changed_at, '-infinity') <= filed_at
QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY changed_at DESC, update_id DESC, installation_id) = 1
