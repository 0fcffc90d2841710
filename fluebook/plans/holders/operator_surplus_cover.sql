-- The overlaps of each operator's surpluses and shortfalls, laid end to end, and what is left of each.
-- Uses: sites
WITH balances AS (
    SELECT holder, installation_id AS id, coalesce(allocation, 0) - tonnes AS balance, abs(balance) AS size,
        sum(size) OVER (PARTITION BY holder, sign(balance) ORDER BY size DESC, installation_id) AS reach
    FROM sites
    WHERE tonnes > 0 AND holder IS NOT NULL
), covered AS MATERIALIZED (
    SELECT holder, 'covered' AS kind, giver.id AS from_id, taker.id AS to_id,
        (least(giver.reach, taker.reach)
            - greatest(giver.reach - giver.size, taker.reach - taker.size))::BIGINT AS tonnes
    FROM balances AS giver JOIN balances AS taker USING (holder)
    WHERE giver.balance > 0 AND taker.balance < 0 AND tonnes > 0
), rests AS (
    SELECT holder, if(balance > 0, 'spare', 'uncovered'), if(balance > 0, id, ''), if(balance > 0, '', id),
        (size - (SELECT coalesce(sum(tonnes), 0) FROM covered WHERE id IN (from_id, to_id)))::BIGINT AS rest
    FROM balances
)
FROM covered UNION ALL FROM rests WHERE rest > 0
