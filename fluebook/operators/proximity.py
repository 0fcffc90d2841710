"""Distance joins on the globe, for points with the Cartesian columns ``x``, ``y`` and ``z``.

Points are first deduplicated by position. Only :func:`find_pairs_within_radius` does work
proportional to the number of pairs, because it returns them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    posexplode,
    sort_array,
    struct,
)

from fluebook.functions.globe import EARTH_RADIUS_KM, chord_to_arc_km, arc_to_chord_km
from fluebook.operators.cell_tree import (
    LEAF_SIZE,
    PROBES_PER_TASK,
    CellTree,
    Grid,
    MergeFunctions,
    aggregate_by_key,
)
from fluebook.operators.graphs import with_connected_component
from fluebook.operators.joins import (
    lookup_join,
    splittable_join,
    spread,
    compute_task_count,
)
from fluebook.operators.lineage import (
    MaterializedTable,
    materialize,
    materialize_as_table,
    measure,
)

AXES = ("x", "y", "z")

# Distances that differ by less than this many kilometres are treated as tied.
TIE_TOLERANCE_KM = 1e-6

# Prevents floating-point error from dropping a pair that is exactly at the distance limit.
_EPSILON_KM = 1e-9

# Cell width, in search radii, when points are replicated to nearby cells. Averages under five copies instead of eight.
_WIDE_CELL_FACTOR = 3

# Candidate lists are scanned in batches of this many targets, until enough are found within the radius.
_RUN_LENGTH = 32

_DISTANCE_SQL = (
    "sqrt((x - at_x) * (x - at_x) + (y - at_y) * (y - at_y) + (z - at_z) * (z - at_z))"
)


def aggregate_within_radius(
    points: DataFrame,
    radius_km: float,
    merge_funcs: MergeFunctions,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """For each position, aggregate the points at *other* positions at most ``radius_km`` away.

    Positions without neighbours produce no row.
    """
    chord_km, grid = _build_search_grid(radius_km)
    positions = measure(aggregate_by_key(points, AXES, merge_funcs))
    tree = CellTree(positions.frame, grid, merge_funcs, leaf_size=leaf_size)

    def with_depth(candidates: DataFrame) -> DataFrame:
        # The search region excludes its centre, so a bounding ball that contains the probe must be expanded too.
        candidates = candidates.withColumn("distance", expr(_DISTANCE_SQL))
        excludes_centre = f"distance > if(radius > 0, radius + {_EPSILON_KM}, 0)"
        return candidates.withColumn(
            "depth",
            expr(
                f"if({excludes_centre}, {chord_km}D - distance, if(radius > 0, 0, -1))"
            ),
        )

    return tree.totals(
        _build_probes(positions, chord_km, grid).drop(*merge_funcs), AXES, with_depth
    )


def find_nearest_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    by: Sequence[str] = (),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Add ``nearest`` to ``origins``: the ``id`` of the closest target with the same ``by`` values.

    It is null if no target is within ``radius_km``. Ties go to the lowest id.
    """
    chord_km, grid = _build_search_grid(radius_km)
    keys = [*by, *AXES]
    tree = CellTree(
        targets.groupBy(keys).agg(F.min("id").alias("id")),
        grid,
        {"id": F.min},
        by,
        leaf_size,
    )

    def prune_candidates(candidates: DataFrame) -> DataFrame:
        upper_bound = F.min(col("distance") + col("radius")).over(
            Window.partitionBy(keys)
        )
        return candidates.withColumn("best", upper_bound).filter(
            f"distance - radius <= best + {TIE_TOLERANCE_KM}"
        )

    def split_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        in_range = prune_candidates(
            candidates.withColumn("distance", expr(_DISTANCE_SQL)).filter(
                f"distance - radius <= {chord_km}D"
            )
        )
        return in_range.filter("radius = 0"), in_range

    matches = tree.search(
        _build_probes(measure(origins.select(keys).distinct()), chord_km, grid),
        split_candidates,
    )
    return lookup_join(
        origins,
        prune_candidates(matches).groupBy(keys).agg(F.min("id").alias("nearest")),
        keys,
        "left",
    )


def find_top_k_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    k: int,
    leaf_size: int = LEAF_SIZE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """For each origin position, find the ``k`` targets within ``radius_km`` with the lowest (unique) ``rank``.

    ``place`` numbers them from 1 and ``km`` is their distance. With ``carry``, origins are not deduplicated and
    those columns are passed through.

    Each origin scans a list of the top-ranked targets near its cell, so no pairs are shuffled or sorted. If a truncated
    list yields fewer than ``k`` matches, as happens next to a dense town, this falls back to searching all nearby targets.
    """
    chord_km, grid = _build_search_grid(radius_km, _WIDE_CELL_FACTOR)
    queries = (
        origins.select(*AXES, *carry) if carry else origins.select(*AXES).distinct()
    )
    targets = targets.select(*AXES, "rank")
    first_pass = materialize_as_table(
        _top_k_from_candidates(
            queries, targets, chord_km, grid, k, n_listed=2 * leaf_size
        )
    )
    is_resolved = expr(f"is_whole OR size(best) = {k}")
    resolved = first_pass.filter(is_resolved)
    unresolved = first_pass.filter(~is_resolved).drop("best")

    positions = measure(unresolved.select(*AXES).distinct())
    if positions.n_rows:
        cells = (
            _explode_to_nearby_cells(positions.frame, chord_km, grid)
            .select(grid.key)
            .distinct()
        )
        nearby_targets = lookup_join(
            targets.withColumns(grid.cell_of()), cells, grid.key, "left_semi"
        )
        resolved = resolved.unionByName(
            lookup_join(
                unresolved,
                _top_k_by_tree_search(
                    positions, nearby_targets, radius_km, k, leaf_size
                ),
                AXES,
            )
        )
    return resolved.select(
        *queries.columns, posexplode("best").alias("before", "target")
    ).select(
        *queries.columns,
        expr("before + 1 AS place"),
        "target.rank",
        chord_to_arc_km("target.distance").alias("km"),
    )


def with_spatial_cluster(
    points: DataFrame, radius_km: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add ``component``, a cluster id shared by points connected by hops of at most ``radius_km`` (0.02 or more).

    All points in one second-level grid cell are within the radius of one another, so the graph's vertices are
    cells, not points. Once two cells are known to be connected, their bounding balls are not expanded further.
    """
    chord_km, grid = _build_search_grid(radius_km)
    positions = measure(points.select(*AXES).distinct())
    tree = CellTree(positions.frame, grid, {}, leaf_size=leaf_size)
    point_cell = grid.finer().cell_number()
    entry_cell = grid.finer().cell_number("at_")

    def split_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        pairs = candidates.withColumns(
            {"distance": expr(_DISTANCE_SQL), "a": point_cell, "b": entry_cell}
        )
        in_range = pairs.filter(f"distance - radius <= {chord_km}D AND a < b")
        connected = measure(
            in_range.filter(f"distance + radius <= {chord_km}D")
            .select("a", "b")
            .distinct()
        )
        return connected.frame, lookup_join(
            in_range.filter("radius > 0"), connected, ["a", "b"], "left_anti"
        )

    edges = tree.search(_build_probes(positions, chord_km, grid), split_candidates)
    return with_connected_component(
        points.withColumn("_cell", point_cell), "_cell", edges
    ).drop("_cell")


def find_pairs_within_radius(
    points: DataFrame, radius_km: float, chunk_size: int = 1000
) -> DataFrame:
    """Return each pair of points at most ``radius_km`` apart exactly once, with the distance in ``km``.

    Columns of the point with the greater ``id`` are prefixed with ``at_``. Skewed cells are salted into
    chunks, so their pairs are produced by many tasks. Two points are joined in the greater of their cells, so
    each point is shuffled about four times, regardless of how many pairs it belongs to.
    """
    chord_km, grid = _build_search_grid(radius_km, _WIDE_CELL_FACTOR)
    materialized = measure(points)
    targets = materialized.frame.toDF(
        *[f"at_{name}" for name in points.columns]
    ).withColumns(grid.cell_of("at_"))
    cells = targets.groupBy(grid.key).agg(ceil(count("*") / chunk_size).alias("chunks"))
    skewed_cells = measure(cells.filter("chunks > 1"))
    join_keys = [*grid.key, "chunk"]
    n_tasks = compute_task_count(materialized, PROBES_PER_TASK)

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        salted = lookup_join(df, skewed_cells, grid.key, "left").withColumn(
            "chunk", expr(salt_sql)
        )
        return salted.drop("chunks").repartition(n_tasks, *join_keys)

    cell = array(*grid.key)
    point_cell = array(*grid.cell_of().values())
    probes = (
        _explode_to_nearby_cells(materialized.frame, chord_km, grid)
        .filter(cell >= point_cell)
        .withColumn("_visits", cell > point_cell)
    )
    probes = salt_and_repartition(
        probes, "explode(sequence(0, coalesce(chunks, 1) - 1))"
    )
    targets = salt_and_repartition(
        targets, "pmod(xxhash64(at_id), coalesce(chunks, 1))"
    )
    is_pair = f"{_DISTANCE_SQL} <= {chord_km}D AND if(_visits, id != at_id, id < at_id)"
    lower_id_cols = [
        f"if(id < at_id, `{name}`, `at_{name}`) AS `{name}`" for name in points.columns
    ]
    higher_id_cols = [
        f"if(id < at_id, `at_{name}`, `{name}`) AS `at_{name}`"
        for name in points.columns
    ]
    pairs = probes.join(targets.hint("merge"), join_keys).filter(is_pair)
    return pairs.withColumn("km", chord_to_arc_km(expr(_DISTANCE_SQL))).selectExpr(
        *lower_id_cols, *higher_id_cols, "km"
    )


def snap_to_grid(points: DataFrame, error_km: float) -> DataFrame:
    """Snap points to a grid whose spacing changes no pairwise distance by more than ``error_km``."""
    step = 0.99 * error_km / math.sqrt(3)
    return points.withColumns(
        {axis: floor(col(axis) / step + 0.5) * step for axis in AXES}
    )


def _top_k_from_candidates(
    origins: DataFrame,
    targets: DataFrame,
    chord_km: float,
    grid: Grid,
    k: int,
    n_listed: int,
) -> DataFrame:
    """Add ``best``, the top ``k`` in range among the first ``n_listed`` targets near the origin's cell.

    ``is_whole`` is true if that candidate list is known to be complete.
    """
    row_number = F.row_number().over(Window.partitionBy(grid.key).orderBy("rank"))
    candidates = (
        _explode_to_nearby_cells(targets, chord_km, grid)
        .withColumn("_number", row_number)
        .filter(f"_number <= {n_listed}")
    )
    entry = struct("rank", *[col(axis).alias(f"at_{axis}") for axis in AXES])
    candidate_lists = candidates.groupBy(grid.key).agg(
        sort_array(collect_list(entry)).alias("listed")
    )
    batches_sql = f"transform(sequence(1, size(listed), {_RUN_LENGTH}), start -> slice(listed, start, {_RUN_LENGTH}))"
    batched_lists = candidate_lists.selectExpr(
        *grid.key, f"size(listed) < {n_listed} AS is_whole", f"{batches_sql} AS runs"
    )

    distance_sql = _DISTANCE_SQL.replace("at_", "target.at_")
    in_range_sql = f"""aggregate(runs, slice(runs[0], 1, 0), (found, run) ->
        if(size(found) >= {k}, found, concat(found, filter(run, target -> {distance_sql} <= {chord_km}D))))"""
    top_k_sql = f"transform(slice({in_range_sql}, 1, {k}), target -> struct(target.rank AS rank, {distance_sql} AS distance))"
    joined = splittable_join(
        origins.withColumns(grid.cell_of()),
        batched_lists.hint("merge"),
        grid.key,
        "left",
    )
    return joined.selectExpr(
        *origins.columns, "nvl(is_whole, true) AS is_whole", f"{top_k_sql} AS best"
    )


def _top_k_by_tree_search(
    positions: MaterializedTable,
    targets: DataFrame,
    radius_km: float,
    k: int,
    leaf_size: int,
) -> DataFrame:
    """Return the top ``k`` targets in range as the array ``best``, for each position that has any.

    A target position or bounding ball entirely within the radius guarantees a match at its minimum rank. A ball is
    therefore expanded only if fewer than ``k`` such matches rank ahead of its own minimum.
    """
    chord_km, grid = _build_search_grid(radius_km)
    rank_window = Window.partitionBy(*AXES).orderBy("rank")

    def keep_top_k(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_number", F.row_number().over(rank_window))
            .filter(f"_number <= {k}")
            .drop("_number")
        )

    def split_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        in_range = candidates.withColumn("distance", expr(_DISTANCE_SQL)).filter(
            f"distance - radius <= {chord_km}D"
        )
        is_contained = expr(f"distance + radius <= {chord_km}D")
        n_better = count_if(is_contained).over(
            rank_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return keep_top_k(in_range.filter("radius = 0")), in_range.withColumn(
            "n_better", n_better
        ).filter(f"n_better < {k}")

    top_targets = materialize(
        keep_top_k(targets.select(*AXES, "rank")).withColumn(
            "best", F.first("rank").over(rank_window)
        )
    )
    tree = CellTree(
        top_targets.filter("rank = best"), grid, {"rank": F.min}, leaf_size=leaf_size
    )
    matched_positions = tree.search(
        _build_probes(positions, chord_km, grid), split_candidates
    )
    matches = lookup_join(
        matched_positions.selectExpr(*AXES, "rank AS best", "distance"),
        top_targets.select("best", "rank"),
        ["best"],
    )
    return (
        keep_top_k(matches)
        .groupBy(*AXES)
        .agg(expr("sort_array(collect_list(struct(rank, distance))) AS best"))
    )


def _build_search_grid(radius_km: float, width_factor: int = 2) -> tuple[float, Grid]:
    """Return the radius as a chord length, and a grid whose cells are ``width_factor`` times that wide.

    A ball of that radius spans up to two cells per axis.
    """
    chord_km = arc_to_chord_km(radius_km) + _EPSILON_KM
    return chord_km, Grid(
        AXES, size=width_factor * chord_km, extent=2 * EARTH_RADIUS_KM
    )


def _build_probes(points: MaterializedTable, chord_km: float, grid: Grid) -> DataFrame:
    """Apply :func:`_explode_to_nearby_cells` after repartitioning the points to bound the task size."""
    return _explode_to_nearby_cells(
        spread(points, PROBES_PER_TASK, *AXES), chord_km, grid
    )


def _explode_to_nearby_cells(
    points: DataFrame, chord_km: float, grid: Grid
) -> DataFrame:
    """Return one row per point and cell within ``chord_km`` of it on each axis."""
    for axis in AXES:
        first = grid.index_sql(f"{axis} - {chord_km}D")
        last = grid.index_sql(f"{axis} + {chord_km}D")
        points = points.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
        )
    return points
