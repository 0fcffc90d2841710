-- Each sector's life table, from one row per site and year at risk.
-- Uses: sites, site_years
WITH spans AS (
    SELECT installation_id, min(year) FILTER (tonnes > 0) AS began, max(year) FILTER (tonnes > 0) AS ended,
        max(year) FILTER (excluded) AS opted_out
    FROM site_years
    WHERE year <= 2025
    GROUP BY ALL
), lived AS (
    SELECT sector, began, ended, unnest(range(began, ended + 1)) AS year,
        if(regexp_full_match(year_of_first_emissions, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            try_cast(round(try_cast(year_of_first_emissions AS DOUBLE)) AS INTEGER), NULL) AS declared,
        CASE WHEN ended = 2025 THEN 'censored' WHEN closed THEN 'revoked' WHEN opted_out > ended THEN 'excluded'
            ELSE 'unexplained' END AS ending
    FROM sites JOIN spans USING (installation_id)
), counted AS (
    SELECT sector, (year - if(declared > 0 AND declared < began, declared, began) + 1)::INTEGER AS age,
        count(*) AS at_risk,
        count(*) FILTER (year = ended AND ending = 'censored') AS n_censored,
        count(*) FILTER (year = ended AND ending = 'revoked') AS n_revoked,
        count(*) FILTER (year = ended AND ending = 'excluded') AS n_excluded,
        count(*) FILTER (year = ended AND ending = 'unexplained') AS n_unexplained
    FROM lived
    GROUP BY ALL
), surviving AS (
    SELECT *, product(1 - (n_revoked + n_excluded + n_unexplained) / at_risk) OVER older AS survival
    FROM counted
    WINDOW older AS (PARTITION BY sector ORDER BY age)
)
SELECT * EXCLUDE (earlier), sum(earlier * n_revoked / at_risk) OVER so_far AS p_revoked,
    sum(earlier * n_excluded / at_risk) OVER so_far AS p_excluded,
    sum(earlier * n_unexplained / at_risk) OVER so_far AS p_unexplained
FROM (SELECT *, lag(survival, 1, 1) OVER (PARTITION BY sector ORDER BY age) AS earlier FROM surviving)
WINDOW so_far AS (PARTITION BY sector ORDER BY age)
