-- The bars and trajectories of both sides of every comparison.
-- Uses: selection_pairs, selection_breakdowns, selection_timelines
WITH bars AS (
    SELECT selection_id, dimension, label, n_sites, tonnes_2025 AS tonnes FROM selection_breakdowns
    UNION ALL SELECT selection_id, 'year', year::VARCHAR, n_emitting, emitted_t FROM selection_timelines
)
SELECT b_selection_id, a_selection_id, dimension, label,
    coalesce(a.n_sites, 0) AS a_sites, coalesce(b.n_sites, 0) AS b_sites,
    coalesce(a.tonnes, 0) AS a_tonnes, coalesce(b.tonnes, 0) AS b_tonnes, b_tonnes - a_tonnes AS difference_t
FROM (FROM selection_pairs JOIN bars ON selection_id = a_selection_id) AS a
FULL JOIN (FROM selection_pairs JOIN bars ON selection_id = b_selection_id) AS b
    USING (b_selection_id, a_selection_id, dimension, label)
