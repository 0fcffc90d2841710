-- Each sector's yearly change by kind of move.
-- Uses: site_calendar
WITH steps AS (
    SELECT sector, year, greatest(tonnes, 0) AS now,
        lag(greatest(tonnes, 0)) OVER (PARTITION BY installation_id ORDER BY year) AS before, CASE
            WHEN before = 0 THEN 'entered'
            WHEN now = 0 THEN if(closed, 'closed', 'other_exit')
            ELSE if(now > before, 'rose', 'fell')
        END AS move
    FROM site_calendar
)
SELECT sector, year, sum(before)::BIGINT AS previous_t, sum(now)::BIGINT AS current_t,
    sum(if(move = 'entered', now - before, 0))::BIGINT AS entered_t,
    sum(if(move = 'closed', now - before, 0))::BIGINT AS closed_t,
    sum(if(move = 'other_exit', now - before, 0))::BIGINT AS other_exit_t,
    sum(if(move = 'rose', now - before, 0))::BIGINT AS rose_t,
    sum(if(move = 'fell', now - before, 0))::BIGINT AS fell_t
FROM steps
WHERE year > 2013
GROUP BY ALL
