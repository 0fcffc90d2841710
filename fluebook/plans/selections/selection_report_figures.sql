-- Every cell of every selection's one-page report.
-- Uses: selection_kpis, selection_extents, selection_timelines, selection_largest_sites
-- Uses: compared_figures, selection_breakdowns
WITH bars AS (
    SELECT selection_id, dimension || ':' || if(place <= 10, place::VARCHAR, 'rest') AS item,
        max(label) FILTER (place <= 10) AS label, sum(n_sites) AS n_sites, sum(tonnes_2025) AS tonnes_2025,
        1e2 * sum(tonnes_2025) / nullif(max(whole), 0) AS share_pct
    FROM (SELECT *, sum(tonnes_2025) OVER (PARTITION BY selection_id, dimension) AS whole FROM selection_breakdowns)
    GROUP BY selection_id, item
), entries(selection_id, section, key, entry) AS (
    SELECT selection_id, 'selection_kpis', '', to_json(r) FROM selection_kpis AS r
    UNION ALL SELECT selection_id, 'selection_extents', '', to_json(r) FROM selection_extents AS r
    UNION ALL SELECT selection_id, 'selection_timelines', 'year', to_json(r) FROM selection_timelines AS r
    UNION ALL SELECT selection_id, 'selection_largest_sites', 'place', to_json(r) FROM selection_largest_sites AS r
    UNION ALL SELECT b_selection_id, 'compare_selections', 'measure', to_json(r) FROM compared_figures AS r
    UNION ALL SELECT selection_id, 'selection_breakdowns', 'item', to_json(r) FROM bars AS r
)
SELECT selection_id, section, if(key = '', '', entry ->> key) AS item, field,
    if(field IN ('installation_id', 'name', 'label'), NULL, (entry ->> field)::DOUBLE) AS number,
    if(field IN ('installation_id', 'name', 'label'), entry ->> field, NULL) AS label
FROM (SELECT *, unnest(json_keys(entry)) AS field FROM entries)
WHERE field NOT IN (key, 'selection_id', 'b_selection_id')
