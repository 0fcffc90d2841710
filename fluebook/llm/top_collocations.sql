-- Each language's 2000 most cohesive phrases, from counting every phrase of up to five words.
WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS piece
    FROM texts
), counts AS MATERIALIZED (
    SELECT lang, piece[place:place + size - 1] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(piece, 1) AS place FROM pieces), generate_series(1, 5) AS sizes(size)
    WHERE place + size - 1 <= len(piece)
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words AS whole, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts
    WHERE len(words) > 1 AND f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(whole))) AS cut
    FROM candidates AS own
    WHERE NOT EXISTS (
        FROM candidates AS longer
        WHERE longer.lang = own.lang AND len(longer.whole) > len(own.whole) AND longer.a >= own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, sum(len(piece))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = whole[:cut]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = whole[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
