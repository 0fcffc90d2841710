-- Sites chained by equal folded names or equal entity codes.
-- Uses: sites
WITH RECURSIVE marks AS MATERIALIZED (
    SELECT installation_id, unnest([
        'site ' || installation_id,
        'name ' || nullif(trim(regexp_replace(replace(lower(strip_accents(holder)), 'ς', 'σ'), ' +', ' ', 'g'), ' '),
            ''),
        'code ' || nullif(trim(holder_lei, ' '), '')
    ]) AS mark
    FROM sites
), links AS MATERIALIZED (
    SELECT DISTINCT a.mark, b.mark AS other
    FROM marks AS a JOIN marks AS b USING (installation_id)
    WHERE b.mark NOT LIKE 'site %'
), reached(installation_id, mark) AS (
    SELECT installation_id, mark FROM marks
    UNION
    SELECT installation_id, other FROM reached JOIN links USING (mark)
), named AS (
    SELECT installation_id, min(smallest) AS identity_id
    FROM reached JOIN (SELECT mark, min(installation_id) AS smallest FROM marks GROUP BY mark) USING (mark)
    GROUP BY installation_id
)
SELECT installation_id, identity_id, count(*) OVER same AS n_sites, count(DISTINCT holder) OVER same AS n_spellings,
    coalesce(sum(tonnes) OVER same, 0)::BIGINT AS tonnes_2025
FROM named JOIN sites USING (installation_id)
WINDOW same AS (PARTITION BY identity_id)
