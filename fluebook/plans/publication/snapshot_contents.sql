-- The yearly rows that a stored snapshot holds for each site, and for each installation without a site.
-- Uses: sites
WITH sums AS (
    SELECT registry_code, installation_identifier, count(*) AS n_rows,
        count(nullif(verified_emissions, -1)) AS n_reported, count(*) FILTER (excluded) AS n_excluded,
        sum(nullif(verified_emissions, -1))::BIGINT AS emitted_t, sum(nullif(allocation, -1))::BIGINT AS allocated_t
    FROM installation_years
    GROUP BY ALL
)
SELECT registry_code, installation_identifier, coalesce(installation_id, '') AS installation_id, sector, status, rank,
    coalesce(n_rows, 0) AS n_rows, coalesce(n_reported, 0) AS n_reported, coalesce(n_excluded, 0) AS n_excluded,
    emitted_t, allocated_t
FROM sites FULL JOIN sums USING (registry_code, installation_identifier)
