-- The emitters that each number of decimal places would show as zero.
-- Uses: sites
SELECT sector, places, count(*) AS n_emitting, count(*) FILTER (erased) AS n_erased,
    sum(if(erased, tonnes, 0))::BIGINT AS erased_t
FROM (
    SELECT *, round(tonnes / 1e6 * pow(10, places)) = 0 AS erased
    FROM (SELECT sector, tonnes, unnest(range(7))::INTEGER AS places FROM sites WHERE tonnes > 0)
)
GROUP BY ALL
