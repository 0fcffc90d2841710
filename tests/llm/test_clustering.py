"""Tests for Shallot k-means against a brute-force implementation that computes all distances in each iteration."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fluebook.llm.clustering import cluster_embeddings
from fluebook.llm.queries import embedding_clusters
from fluebook.llm.shallot import Bounds, ShallotSearch
from tests.llm.samples import with_clashing_columns


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans(rows, n_components, n_clusters, n_rounds):
    """Return the centroids and a ``(vec_id, cluster, distance)`` tuple for each valid row."""
    complete_rows = [
        row for row in rows if len(row[1] or ()) == n_components and None not in row[1]
    ]
    valid_rows = [
        (key, [math.floor(64 * x) for x in values])
        for key, values in complete_rows
        if all(map(math.isfinite, values))
    ]
    seeds = sorted(
        valid_rows,
        key=lambda row: ("~" if row[0] is None else digest(f"1:{row[0]}"), row[1]),
    )
    vectors, centroids = (
        np.array([row[1] for row in subset])
        for subset in (valid_rows, seeds[:n_clusters])
    )
    for _ in range(n_rounds):
        nearest = squared_distances(vectors, centroids).argmin(axis=1)
        for cluster_id in set(nearest):
            centroids[cluster_id] = (
                vectors[nearest == cluster_id].sum(axis=0)
                // (nearest == cluster_id).sum()
            )
    distances = squared_distances(vectors, centroids)
    assignments = zip(
        [row[0] for row in valid_rows],
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )
    return centroids.tolist(), sorted(assignments, key=repr)


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def run_clustering(df, *args):
    result = cluster_embeddings(df, *args)
    return result.centroids.tolist(), sorted(
        map(tuple, result.assignment.collect()), key=repr
    )


@given(st.integers(0, 10**6), st.integers(1, 9), st.sampled_from([2, 5, 10**8]))
@settings(deadline=None)
def test_search_finds_first_nearest_centroid_after_centroid_updates(
    seed, n_centroids, max_coord
):
    rng = np.random.default_rng(seed)
    vectors, centroids = (
        rng.integers(-max_coord, max_coord, (n, 3)) for n in (200, n_centroids)
    )
    prev_centroids = centroids
    bounds = Bounds.unknown(200, n_centroids)
    for step in (1, max_coord // 2, 0, 1):
        bounds = ShallotSearch(centroids, prev_centroids).assign(vectors, bounds)
        distances = squared_distances(vectors, centroids)
        assert bounds.nearest.tolist() == distances.argmin(axis=1).tolist()
        sorted_distances = np.sqrt(np.sort(distances, axis=1))
        assert (bounds.upper >= sorted_distances[:, 0]).all() and (
            bounds.lower[:, None] <= sorted_distances[:, 1:]
        ).all()
        prev_centroids = centroids
        centroids = centroids + rng.integers(-step, step + 1, centroids.shape)


def test_search_prunes_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (100, 2))
    vectors = centroids.repeat(50, axis=0) + rng.integers(-40, 40, (5000, 2))
    bounds = ShallotSearch(centroids, centroids).assign(
        vectors, Bounds.unknown(5000, 100)
    )
    search = ShallotSearch(
        centroids + rng.integers(-10, 10, centroids.shape), centroids
    )
    search.assign(vectors, bounds)
    assert 0 < search.n_distances < 5000 * 100 / 50


def test_job_matches_reference_kmeans(spark, medium_data):
    rows = (
        spark.read.parquet(f"{medium_data}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    centroids, assignments = reference_kmeans(rows, 64, 16, 3)
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster_id)
        for cluster_id in range(16)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert sorted(
        map(tuple, embedding_clusters(spark, medium_data).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(("n_clusters", "n_rounds"), [(1, 1), (6, 4), (500, 2), (3, 0)])
def test_handles_invalid_rows_ties_and_column_name_collisions(
    spark, n_clusters, n_rounds
):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    grid = [[x / 64 - 0.001, y / 64] for x in range(-3, 4) for y in range(-3, 4)]
    rows = [
        *enumerate([*invalid_vectors, *grid, *[[0.0, 0.0]] * 30]),
        *[(8, [-1e5, 0.5])] * 2,
        (None, [0.25, 0.25]),
    ]
    df = with_clashing_columns(
        embeddings(spark, rows), "vector", "nearest", "size", "cluster", "lot"
    )
    assert run_clustering(df, 2, n_clusters, n_rounds) == reference_kmeans(
        rows, 2, n_clusters, n_rounds
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [math.nan, 1.0])]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    result = cluster_embeddings(embeddings(spark, rows), 2, 4, 3)
    assert (
        len(result.centroids),
        result.assignment.count(),
        result.clusters().count(),
    ) == (0, 0, 0)


def test_raises_when_vector_norm_is_too_large_for_exact_distances(spark):
    with pytest.raises(PythonException, match="too long for exact distances"):
        cluster_embeddings(embeddings(spark, [(1, [1e30, 0.0])]), 2, 4, 3)
