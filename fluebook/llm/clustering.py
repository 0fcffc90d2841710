"""K-means on quantised embeddings. Integer arithmetic makes the result independent of row and summation order.

Vectors are never shuffled. Each iteration reads them with their distance bounds, finds the nearest centroids, and
materialises them again along with one partial sum per task and centroid. Only centroids are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    posexplode,
    sha2,
)

from fluebook.llm.batches import matrix_to_list_array, extend_schema, map_batches
from fluebook.llm.shallot import Bounds, ShallotSearch, squared_distances
from fluebook.operators.lineage import materialize_as_table, release

# Squared distances between vectors up to this norm stay below 2^63.
_MAX_VECTOR_NORM = 1.5e9

_BOUND_COLUMNS = ("nearest", "second", "upper", "lower")

# Each row is a vector with its bounds or, if `size` is set, a task's partial sum of `size` vectors for centroid `nearest`.
_STATE_SCHEMA = (
    "vector array<long>, nearest int, second int, upper double, lower double, size long"
)


@dataclass(frozen=True)
class ClusteringResult:
    """Final ``centroids``, indexed by cluster id, and ``(vec_id, cluster, distance)`` rows with squared distances."""

    centroids: np.ndarray
    assignment: DataFrame

    def clusters(self) -> DataFrame:
        """Return ``(cluster, centroid, size, inertia)`` for each non-empty cluster. ``inertia`` is a decimal."""
        spark = self.assignment.sparkSession
        cluster_ids = pa.array(range(len(self.centroids)), pa.int32())
        centroids = spark.createDataFrame(
            pa.table(
                {
                    "cluster": cluster_ids,
                    "centroid": matrix_to_list_array(self.centroids),
                }
            )
        )
        inertia = F.sum(col("distance").cast("decimal(28)")).alias("inertia")
        return centroids.join(
            self.assignment.groupBy("cluster").agg(count("*").alias("size"), inertia),
            "cluster",
        )


def cluster_embeddings(
    embeddings: DataFrame,
    n_components: int,
    n_clusters: int,
    n_rounds: int,
    scale: int = 64,
    seed: int = 1,
    oversampling: int = 1,
) -> ClusteringResult:
    """Cluster the ``(vec_id, embedding)`` rows that have exactly ``n_components`` components, all non-null and finite.

    Each component ``x`` is quantised to ``floor(scale * x)``. The initial centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest
    index, and moves each non-empty cluster's centroid to the floor of its mean. A final assignment follows the last
    iteration. With ``oversampling``, ``n_clusters * oversampling`` candidates are sampled, and the initial centroids
    are chosen greedily to minimise the total squared distance from each candidate to its nearest centroid.

    Duplicate rows are counted separately, and each gets an output row. During initialisation, duplicate ids are ordered
    by vector and null ids sort last. Fewer vectors than clusters give fewer centroids, and empty input gives none.
    The job fails if a quantised vector's norm exceeds 1.5e9, because its distances could overflow 64-bit integers.
    """
    if min(n_components, n_clusters, oversampling) < 1 or n_rounds < 0:
        raise ValueError(
            "There is at least one component and one cluster, and no negative number of rounds."
        )
    ids = embeddings.select("vec_id")
    complete = embeddings.filter(F.size("embedding") == n_components).select(
        "vec_id", "embedding"
    )
    quantised = map_batches(
        complete,
        partial(_quantise_batches, n_components, scale),
        extend_schema(ids, "vector array<long>"),
    )
    vectors = checkpoint = materialize_as_table(quantised)

    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    hash_ordered = vectors.select(sample_key.alias("lot"), "vector").orderBy(
        asc_nulls_last("lot"), "vector"
    )
    candidates = np.array(
        [row.vector for row in hash_ordered.take(n_clusters * oversampling)], np.int64
    )
    centroids = before = _select_initial_centroids(
        candidates.reshape(-1, n_components), n_clusters
    )

    for _ in range(n_rounds if len(centroids) else 0):
        state = materialize_as_table(
            map_batches(
                vectors,
                partial(_run_kmeans_iteration, centroids, before),
                extend_schema(ids, _STATE_SCHEMA),
            )
        )
        release(checkpoint)
        checkpoint = state
        vectors = state.filter("size IS NULL")
        before = centroids
        centroids = _update_centroids(state.filter("size IS NOT NULL"), centroids)
        if (centroids == before).all():
            break
    output_schema = extend_schema(ids, "cluster int, distance long")
    assignment = materialize_as_table(
        map_batches(
            vectors, partial(_assign_clusters, centroids, before), output_schema
        )
    )
    release(checkpoint)
    return ClusteringResult(centroids, assignment)


def _quantise_batches(
    n_components: int, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        components = pc.fill_null(
            batch["embedding"].flatten().cast(pa.float64()), np.nan
        )
        values = components.to_numpy().reshape(-1, n_components)
        is_finite = np.isfinite(values).all(axis=1)
        vectors = np.floor(values[is_finite] * scale)
        if (np.linalg.norm(vectors, axis=1) > _MAX_VECTOR_NORM).any():
            raise OverflowError(
                f"An embedding is too long for exact distances at scale {scale}; use a smaller one."
            )
        yield [
            batch["vec_id"].filter(is_finite),
            matrix_to_list_array(vectors.astype(np.int64)),
        ]


def _select_initial_centroids(candidates: np.ndarray, n_clusters: int) -> np.ndarray:
    """Greedily select ``n_clusters`` candidates to minimise the total squared distance to the nearest selected one."""
    if len(candidates) <= n_clusters:
        return candidates
    distances = np.array(
        [squared_distances(candidates, candidate) for candidate in candidates], float
    )
    selected, min_distances = [], np.inf
    for _ in range(n_clusters):
        selected.append(np.minimum(distances, min_distances).sum(axis=1).argmin())
        min_distances = np.minimum(distances[selected[-1]], min_distances)
    return candidates[selected]


def _find_nearest_centroids(
    centroids: np.ndarray, before: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Bounds]]:
    search = None
    for batch in filter(len, batches):
        search = search or ShallotSearch(centroids, before)
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        if "nearest" in batch.schema.names:
            bounds = Bounds(*[batch[name].to_numpy() for name in _BOUND_COLUMNS])
        else:
            bounds = Bounds.unknown(len(batch), len(centroids))
        yield batch, vectors, search.assign(vectors, bounds)


def _run_kmeans_iteration(
    centroids: np.ndarray, before: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    for batch, vectors, bounds in _find_nearest_centroids(centroids, before, batches):
        order = np.argsort(bounds.nearest)
        cluster_ids, offsets, counts = np.unique(
            bounds.nearest[order], return_index=True, return_counts=True
        )
        sums[cluster_ids] += np.add.reduceat(vectors[order], offsets)
        sizes[cluster_ids] += counts
        yield [
            batch["vec_id"],
            batch["vector"],
            *astuple(bounds),
            pa.nulls(len(batch), pa.int64()),
        ]
    non_empty_ids = np.flatnonzero(sizes).astype(np.int32)
    nulls = [None] * len(non_empty_ids)
    yield [
        nulls,
        matrix_to_list_array(sums[non_empty_ids]),
        non_empty_ids,
        nulls,
        nulls,
        nulls,
        sizes[non_empty_ids],
    ]


def _assign_clusters(
    centroids: np.ndarray, before: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch, vectors, bounds in _find_nearest_centroids(centroids, before, batches):
        yield [
            batch["vec_id"],
            bounds.nearest,
            squared_distances(vectors, centroids[bounds.nearest]),
        ]


def _update_centroids(partial_sums: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the exact floor of its cluster's mean. Centroids of empty clusters are unchanged."""
    components = partial_sums.select(
        "nearest", "size", posexplode("vector").alias("axis", "value")
    )
    total = F.sum(col("value").cast("decimal(28)")).alias("total")
    size = F.sum("size").alias("size")
    totals = components.groupBy("nearest", "axis").agg(total, size)
    means = totals.selectExpr(
        "nearest", "axis", "(total - pmod(total, size)) div size"
    ).toArrow()
    cluster_ids, axes, values = (column.to_numpy() for column in means.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster_ids, axes] = values
    return new_centroids
