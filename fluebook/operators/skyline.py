"""Distributed skyline (Pareto front) over three metrics, for results of any size.

Each group's points are ranked on two metrics to form a grid of equal-sized columns and rows. A point is dominated
if a cell that is higher on both axes matches or exceeds its third metric, which prunes nearly all points. The rest
can only be dominated within their own column or row. These two subproblems are partitioned recursively until they
are small enough to brute-force, so no task has to hold a whole group, or even its skyline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, struct

from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.lineage import MaterializedTable, materialize_as_table, measure
from fluebook.operators.ranking import with_row_number

LEAF_SIZE = 256

_MAX_SLABS = 512
_PARTITION_KEY = ["peers", "path"]


def compute_skyline(
    df: DataFrame,
    metric_cols: Sequence[str],
    by: Sequence[str] = (),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the non-dominated rows of each group.

    A row is dominated if another is at least as high on all three ``metric_cols`` and higher on one. Rows tied on
    all three are kept or dropped together. Rows with a null metric are excluded; a null group key is a valid group.
    ``df`` is scanned twice, and partitions of up to ``leaf_size`` points are compared pairwise.
    """
    if len(metric_cols) != 3 or leaf_size < 1:
        raise ValueError("A skyline takes three measures and a positive leaf size.")
    point = struct(
        *[col(name).alias(axis) for name, axis in zip(metric_cols, "xyz", strict=True)]
    )
    join_key = struct(struct(lit(0), *by).alias("peers"), point.alias("point"))
    keyed_df = df.dropna(subset=list(metric_cols)).withColumn("_identity", join_key)

    # Each split copies a point into two partitions and halves its share. Skyline points have shares that sum to 1.
    points = (
        keyed_df.select("_identity.*")
        .distinct()
        .selectExpr("*", "'' AS path", "1D AS share")
    )
    local_skylines = []
    while True:
        points = materialize_as_table(points)
        oversized = measure(
            points.groupBy(_PARTITION_KEY)
            .agg(count("*").alias("n"))
            .filter(col("n") > leaf_size)
        )
        local_skylines.append(
            _brute_force_skyline(
                lookup_join(points, oversized, _PARTITION_KEY, "left_anti")
            )
        )
        if not oversized.n_rows:
            break
        points = _prune_and_partition(
            lookup_join(points, oversized, _PARTITION_KEY), oversized
        )
    skyline = (
        union_by_name(local_skylines)
        .groupBy("peers", "point")
        .agg(F.sum("share").alias("share"))
        .filter("share = 1")
    )
    skyline_keys = skyline.select(struct("peers", "point").alias("_identity"))
    return lookup_join(keyed_df, skyline_keys, ["_identity"], "left_semi").drop(
        "_identity"
    )


def _brute_force_skyline(points: DataFrame) -> DataFrame:
    dominates = (
        "q.point.y >= p.point.y AND q.point.z >= p.point.z AND q.point > p.point"
    )
    partitions = points.groupBy(_PARTITION_KEY).agg(
        expr("sort_array(collect_list(struct(point, share)), false) AS part")
    )
    return partitions.selectExpr(
        "peers", f"inline(filter(part, p -> NOT exists(part, q -> {dominates})))"
    )


def _prune_and_partition(points: DataFrame, partitions: MaterializedTable) -> DataFrame:
    """Drop points dominated by a cell higher on both axes, and copy the rest into their column and row partitions.

    Rank ties are broken by the other metrics, so a point ranks higher on both axes than any point it dominates.
    """
    n_slabs = f"least(ceil(sqrt(n)), {_MAX_SLABS})"
    grid = partitions.frame
    for slab_col, axis in (("col", "x"), ("row", "y")):
        ranked = with_row_number(
            points, [f"point.{axis}", "point"], slab_col, by=_PARTITION_KEY
        )
        points = ranked.withColumn(
            slab_col, expr(f"({slab_col} - 1) * {n_slabs} div n")
        )
        grid = grid.withColumn(slab_col, explode(expr(f"sequence(0, {n_slabs} - 1)")))

    cell_key = [*_PARTITION_KEY, "col", "row"]
    thresholds = (
        union_by_name([points, grid])
        .groupBy(cell_key)
        .agg(F.max("point.z").alias("bar"))
    )
    for partition_col, order_col in (("col", "row"), ("row", "col")):
        window = (
            Window.partitionBy(*_PARTITION_KEY, partition_col)
            .orderBy(desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        thresholds = thresholds.withColumn("bar", F.max("bar").over(window))
    candidates = lookup_join(
        points, thresholds.filter("bar IS NOT NULL"), cell_key, "left"
    ).filter("bar IS NULL OR point.z > bar")
    child_paths = (
        "explode(array(concat(path, 'c', col), concat(path, 'r', row))) AS path"
    )
    return candidates.selectExpr("peers", "point", child_paths, "share / 2 AS share")
