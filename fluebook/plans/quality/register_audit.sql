-- Register entries that contradict themselves or their reports.
WITH entries AS (
    SELECT *, try_cast(regexp_extract(permit_revocation_date, '^[0-9]{4}') AS INTEGER) AS revoked_year,
        try_cast(regexp_extract(year_of_first_emissions, '^ *([0-9]{4})(\.0)? *$', 1) AS INTEGER) AS declared_year
    FROM installations
    LEFT JOIN (
        SELECT registry_code, installation_identifier, count(*) AS n_rows,
            min(period_year) FILTER (verified_emissions > 0) AS first_year,
            max(period_year) FILTER (verified_emissions > 0) AS last_year
        FROM installation_years
        GROUP BY ALL
    ) USING (registry_code, installation_identifier)
)
SELECT installation_id, 'id_mismatch' AS issue, NULL::INTEGER AS found_year
    FROM entries WHERE installation_id <> format('{}_{}', registry_code, installation_identifier)
UNION ALL SELECT installation_id, 'no_yearly_rows', NULL FROM entries WHERE n_rows IS NULL
UNION ALL SELECT installation_id, 'unreadable_revocation', NULL
    FROM entries WHERE permit_revocation_date IS NOT NULL AND revoked_year IS NULL
UNION ALL SELECT installation_id, 'emits_after_revocation', last_year FROM entries WHERE last_year > revoked_year
UNION ALL SELECT installation_id, 'first_year_differs', first_year FROM entries WHERE first_year <> declared_year
