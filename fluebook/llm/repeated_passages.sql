-- What goes from each document and what stays, from listing the 100 bytes that start at every place.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), places AS (
    SELECT doc_id, place, hex(data[place:place]) AS byte, data[place:place + 99] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, byte,
        octet_length(string) = 100 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS is_repeat
    FROM places
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (in_text ROWS 99 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (in_text ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
