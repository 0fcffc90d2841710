-- The key figures of both sides of every comparison.
-- Uses: selection_pairs, selection_kpis, selection_members
WITH figures AS (
    FROM (SELECT selection_id, COLUMNS(* EXCLUDE (selection_id))::DOUBLE FROM selection_kpis)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (selection_id))))
)
SELECT selection_pairs.*, a.measure, a.value AS a_value, b.value AS b_value, b.value - a.value AS difference, (
    SELECT count(*) FROM selection_members AS x JOIN selection_members AS y USING (installation_id)
    WHERE x.selection_id = a_selection_id AND y.selection_id = b_selection_id
) AS n_shared
FROM selection_pairs
JOIN figures AS a ON a.selection_id = a_selection_id
JOIN figures AS b ON b.selection_id = b_selection_id AND b.measure = a.measure
