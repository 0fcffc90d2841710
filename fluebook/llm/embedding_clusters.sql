-- Sixteen clusters after three rounds of k-means in integers, from comparing every vector with every centroid.
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(vector, 1) AS axis, unnest(vector) AS x FROM vectors
), centroids(turn, cluster, axis, c) AS (
    SELECT 0, cluster::INTEGER, axis, x
    FROM (SELECT vec_id, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster FROM vectors)
    JOIN components USING (vec_id)
    WHERE cluster < 16
    UNION ALL
    SELECT turn + 1, cluster, axis, coalesce((total - (total % size + size) % size) // size, c)::BIGINT
    FROM centroids LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS size
        FROM components JOIN (
            SELECT vec_id, cluster
            FROM components JOIN centroids USING (axis)
            GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - c) * (x - c)), cluster) = 1
        ) USING (vec_id)
        GROUP BY ALL
    ) USING (cluster, axis)
    WHERE turn < 3
), assigned AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids USING (axis)
    WHERE turn = 3
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids
    WHERE turn = 3
    GROUP BY cluster
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (cluster)
