-- The selections that are compared.
SELECT b.selection_id AS b_selection_id, a.selection_id AS a_selection_id
FROM saved_selections AS b JOIN saved_selections AS a ON a.selection_id = b.compare_to
