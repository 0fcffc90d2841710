-- Every selection by sector, country, operator and region.
-- Uses: member_sites
WITH labelled AS (
    SELECT selection_id, tonnes, unnest(['sector', 'country', 'operator', 'region']) AS dimension,
        unnest([sector, country, coalesce(holder, ''), coalesce(nuts2, '')]) AS label
    FROM member_sites
    WHERE installation_id IS NOT NULL
), bars AS (
    SELECT selection_id, dimension, label, count(*) AS n_sites, coalesce(sum(tonnes), 0)::BIGINT AS tonnes_2025
    FROM labelled
    GROUP BY ALL
)
SELECT *, 1e2 * tonnes_2025 / nullif(sum(tonnes_2025) OVER (PARTITION BY selection_id, dimension), 0) AS share_pct,
    row_number() OVER (PARTITION BY selection_id, dimension ORDER BY tonnes_2025 DESC, label) AS place
FROM bars
