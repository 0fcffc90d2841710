-- The entries that each search finds.
-- Uses: located_sites
WITH mentions AS (
    SELECT tonnes, unnest(['country', 'region', 'operator', 'plant']) AS kind,
        unnest([country, nuts2, holder, installation_id]) AS entry_key,
        unnest([country, name_latn, holder, installation_name]) AS label
    FROM located_sites LEFT JOIN region_shapes ON nuts_id = nuts2
), entries AS MATERIALIZED (
    SELECT kind, entry_key, label, count(*) AS n_sites, coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025,
        replace(lower(strip_accents(label)), 'ς', 'σ') AS folded_label,
        if(kind = 'region', replace(lower(strip_accents(entry_key)), 'ς', 'σ'), NULL) AS folded_code
    FROM mentions
    WHERE entry_key IS NOT NULL
    GROUP BY kind, entry_key, label
)
SELECT search_id, kind, entry_key, label, n_sites, tonnes_2025
FROM (SELECT search_id, replace(lower(strip_accents(trim(typed_text, ' '))), 'ς', 'σ') AS term FROM search_terms)
JOIN entries ON term <> '' AND (contains(folded_label, term) OR contains(folded_code, term))
