-- The twenty largest emitters of every selection.
-- Uses: member_sites
SELECT selection_id, (row_number() OVER in_order)::INTEGER AS place, installation_id, installation_name AS name,
    tonnes AS tonnes_2025, 1e2 * tonnes / sum(tonnes) OVER whole AS share_pct,
    1e2 * sum(tonnes) OVER in_order / sum(tonnes) OVER whole AS cumulative_pct
FROM member_sites
WHERE tonnes > 0
WINDOW whole AS (PARTITION BY selection_id), in_order AS (PARTITION BY selection_id ORDER BY rank)
QUALIFY place <= 20
