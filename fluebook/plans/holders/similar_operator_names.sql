-- Operator names chained by at most two edits, and one for every ten characters, from comparing all pairs.
-- DuckDB counts edits in bytes, so the characters of each pair are first renamed to single bytes.
-- Uses: sites
WITH RECURSIVE names AS MATERIALIZED (
    SELECT trim(regexp_replace(lower(strip_accents(holder)), ' +', ' ', 'g'), ' ') AS name, count(*) AS n_sites
    FROM sites
    WHERE name != ''
    GROUP BY ALL
), pairs AS (
    SELECT a.name, b.name AS other, list_distinct(string_split(a.name || b.name, '')) AS letters,
        array_to_string(letters, '') AS old,
        array_to_string([chr(n::INTEGER + 1) FOR n IN range(len(letters))], '') AS new
    FROM names AS a JOIN names AS b ON a.name != b.name AND abs(length(a.name) - length(b.name)) <= 2
), links AS MATERIALIZED (
    SELECT name, other, levenshtein(translate(name, old, new), translate(other, old, new)) AS distance
    FROM pairs
    WHERE distance <= 2 AND 10 * distance <= greatest(length(name), length(other))
), reached(name, member) AS (
    SELECT name, name FROM names
    UNION
    SELECT reached.name, other FROM reached JOIN links ON links.name = member
)
SELECT name, n_sites,
    (SELECT count(*) FROM links WHERE links.name = names.name) AS n_links,
    (SELECT first(other ORDER BY distance, other) FROM links WHERE links.name = names.name) AS nearest,
    group_name, group_size
FROM names JOIN (SELECT name, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY name) USING (name)
