"""Cluster emissions trajectories by shape, independently of site size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, expr, lit, row_number, sort_array

from fluebook.functions.columns import parse_exprs
from fluebook.models.features import clip_sql
from fluebook.operators.lineage import materialize, measure
from fluebook.plans.sites.profile import load_sites, trajectory
from fluebook.scheme import TRAJECTORY_YEARS
from fluebook.sources.commits import atomic_publish
from fluebook.sources.tables import write_parquet

N_CLUSTERS = 6

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4
_YEAR_INDICES = range(len(TRAJECTORY_YEARS))


def normalize_trajectories(sites: DataFrame) -> DataFrame:
    """Return ``median_t`` and the clipped log ratios of annual tonnes to it, for sites that emit in every year."""
    always_emitting = sites.filter(
        " AND ".join(f"tonnes_{year} > 0" for year in TRAJECTORY_YEARS)
    )
    log_ratios = ", ".join(
        clip_sql(f"ln(tonnes_{year} / median_t)", 1.0) for year in TRAJECTORY_YEARS
    )
    median = sort_array(trajectory())[len(TRAJECTORY_YEARS) // 2]
    return always_emitting.withColumn("median_t", median).selectExpr(
        "installation_id", "median_t", f"array({log_ratios}) AS shape"
    )


def cluster_trajectories(site_shapes: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Add the k-means ``cluster`` of each shape."""
    materialized = measure(site_shapes)
    has_distinct_shapes = materialized.frame.selectExpr(
        "min(xxhash64(shape)) != max(xxhash64(shape))"
    ).first()[0]
    if not has_distinct_shapes:
        return materialize(materialized.frame.withColumn("cluster", lit(0)))
    points = materialized.frame.withColumn("features", array_to_vector("shape"))
    # Initial centroids are sampled by row position, so partitioning and row order must depend only on the data.
    n_partitions = _MIN_PARTITIONS + materialized.n_rows // _ROWS_PER_PARTITION
    repartitioned = points.repartition(
        n_partitions, "installation_id"
    ).sortWithinPartitions("installation_id")
    model = KMeans(k=k, seed=1, maxIter=20, tol=0.02, predictionCol="cluster").fit(
        repartitioned
    )
    return model.transform(points).drop("features")


def summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and ``mean_shape``, with a ``type_id`` ordered from lowest to highest growth."""
    yearly_means = ", ".join(f"avg(shape[{i}])" for i in _YEAR_INDICES)
    clusters = assignments.groupBy("cluster").agg(
        *parse_exprs("count(*) AS n_sites", f"array({yearly_means}) AS mean_shape")
    )
    by_growth = Window.orderBy(
        expr(f"mean_shape[{_YEAR_INDICES[-1]}] - mean_shape[0]"), "cluster"
    )
    return clusters.withColumn("type_id", row_number().over(by_growth) - 1)


def trajectory_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = N_CLUSTERS
) -> DataFrame:
    """Cluster sites by the shape of their emissions trajectory, and publish each cluster's mean shape and size."""
    assignments = cluster_trajectories(
        normalize_trajectories(load_sites(spark, data_dir, TRAJECTORY_YEARS)), k
    )
    with atomic_publish(spark, out_dir) as publish_dir:
        cluster_summary = write_parquet(
            summarize_clusters(assignments), f"{publish_dir}/trajectory_types"
        )
    squared_distance = " + ".join(
        f"pow(shape[{i}] - mean_shape[{i}], 2)" for i in _YEAR_INDICES
    )
    # The summary has at most k rows, so it is safe to broadcast.
    joined = assignments.join(broadcast(cluster_summary), "cluster")
    return joined.selectExpr(
        "installation_id",
        "median_t",
        "type_id",
        f"sqrt({squared_distance}) AS distance",
    )
