-- The 45 columns of the site table.
-- Uses: sites, site_years, region_assignment
WITH wide AS (
    SELECT installation_id,
        max(allocation / 1e6) FILTER (year = 2021) AS a2021,
        max(allocation / 1e6) FILTER (year = 2022) AS a2022,
        max(allocation / 1e6) FILTER (year = 2023) AS a2023,
        max(allocation / 1e6) FILTER (year = 2024) AS a2024,
        max(tonnes / 1e6) FILTER (year = 2013) AS y2013,
        max(tonnes / 1e6) FILTER (year = 2014) AS y2014,
        max(tonnes / 1e6) FILTER (year = 2015) AS y2015,
        max(tonnes / 1e6) FILTER (year = 2016) AS y2016,
        max(tonnes / 1e6) FILTER (year = 2017) AS y2017,
        max(tonnes / 1e6) FILTER (year = 2018) AS y2018,
        max(tonnes / 1e6) FILTER (year = 2019) AS y2019,
        max(tonnes / 1e6) FILTER (year = 2020) AS y2020,
        max(tonnes / 1e6) FILTER (year = 2021) AS y2021,
        max(tonnes / 1e6) FILTER (year = 2022) AS y2022,
        max(tonnes / 1e6) FILTER (year = 2023) AS y2023,
        max(tonnes / 1e6) FILTER (year = 2024) AS y2024,
        max(tonnes / 1e6) FILTER (year = 2025) AS y2025
    FROM site_years
    GROUP BY ALL
)
SELECT id, installation_name AS name, holder, holder_lei AS lei, country, nuts2, city, postal_code,
    activity_type AS activity, activity_type_code AS activity_code, nace_actividad AS nace,
    permit_identifier AS permit_id, sector, status, rank,
    try_cast(round(CASE
        WHEN regexp_full_match(year_of_first_emissions, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(year_of_first_emissions AS DOUBLE)) THEN try_cast(year_of_first_emissions AS DOUBLE) END)
        AS INTEGER) AS first_year,
    last_year, revoked_year, n_positive AS n_years,
    round(last_tonnes / 1e6 * 1e6) / 1e6 AS mt_last,
    round(tonnes / 1e6 * 1e6) / 1e6 AS mt_2025,
    round(tonnes_2024 / 1e6 * 1e6) / 1e6 AS mt_2024,
    round(baseline / 1e6 * 1e6) / 1e6 AS mt_base,
    round(change * 1e1) / 1e1 AS chg,
    round(allocation / 1e6 * 1e6) / 1e6 AS alloc_2025,
    COLUMNS('^a20'), excluded AS excluded_2025,
    round(lat * 1e5) / 1e5 AS lat, round(lon * 1e5) / 1e5 AS lon, COLUMNS('^y20')
FROM sites
LEFT JOIN wide USING (installation_id)
JOIN region_assignment ON id = installation_id
