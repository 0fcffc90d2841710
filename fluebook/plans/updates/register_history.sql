-- The dated versions of every register entry.
WITH states AS (
    SELECT DISTINCT installation_id, update_id, changed_at, account_holder_name, activity_type_code,
        permit_revocation_date, removed IS TRUE AS removed
    FROM (FROM register_updates UNION ALL BY NAME FROM installations)
), opening AS (
    SELECT *, [account_holder_name, activity_type_code, permit_revocation_date, removed::VARCHAR] AS tracked
    FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked)
        OVER (PARTITION BY installation_id ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT installation_id, (row_number() OVER entry)::INTEGER AS version, update_id,
    changed_at AS valid_from, lead(changed_at) OVER entry AS valid_to,
    account_holder_name, activity_type_code, permit_revocation_date, removed
FROM opening
WINDOW entry AS (PARTITION BY installation_id ORDER BY changed_at NULLS FIRST, update_id)
