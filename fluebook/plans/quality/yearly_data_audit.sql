-- What is wrong in the yearly rows of each registry and year.
SELECT registry_code, period_year, count(*) AS n_rows,
    count(*) FILTER (verified_emissions > 0) AS n_positive,
    count(*) FILTER (verified_emissions = 0) AS n_zero,
    count(*) FILTER (verified_emissions = -1) AS n_not_reported,
    count(*) FILTER (verified_emissions < -1) AS n_negative,
    count(*) FILTER (verified_emissions IS NULL) AS n_null,
    count(*) - count(DISTINCT installation_identifier) AS n_surplus,
    count(DISTINCT installation_identifier) FILTER (n_values > 1) AS n_conflicting,
    count(*) - count(known) AS n_orphans
FROM (
    SELECT *, count(DISTINCT nullif(verified_emissions, -1))
        OVER (PARTITION BY registry_code, installation_identifier, period_year) AS n_values
    FROM installation_years
)
LEFT JOIN (SELECT DISTINCT registry_code, installation_identifier, true AS known FROM installations)
    USING (registry_code, installation_identifier)
GROUP BY ALL
