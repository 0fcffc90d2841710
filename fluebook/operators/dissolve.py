"""Polygon union (dissolve) in planar degrees. Input vertices are preserved.

Work that scales with the input is distributed over individual edges. Edges shared by two polygons cancel out. The
rest are split where they cross or touch, so that partially shared borders also cancel. Edges with the exterior on
one side are then kept, and only these boundary edges are shuffled to one task per key to be stitched into rings.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lead, lit, rint, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fluebook.functions.rings import (
    POLYGONS_SCHEMA,
    TOLERANCE,
    interpolate_latitude_sql,
)
from fluebook.operators import stitching
from fluebook.operators.cell_tree import Grid
from fluebook.operators.lineage import materialize

DISSOLVE_GRID = Grid(("lon", "lat"), size=0.125, extent=181.0)

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")

# Pickle the stitching module by value, so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(stitching)


def dissolve_polygons(
    edges: DataFrame, key: str, grid: Grid = DISSOLVE_GRID
) -> DataFrame:
    """Union the polygons of each ``key``, given as directed edges ``(x1, y1, x2, y2)`` with the interior on the left.

    Each element of the resulting ``polygons`` is a closed counterclockwise exterior ring followed by its holes.
    Polygons that touch only at points stay separate, as do holes. A key whose polygons have no area produces no
    row. Cells of ``grid`` should hold a few dozen edges each; the grid affects only performance.
    """
    unshared = materialize(
        _cancel_opposite_edges(edges.withColumn("weight", lit(1)), key)
    )
    noded = materialize(
        _cancel_opposite_edges(_split_at_intersections(unshared, key, grid), key)
    )
    schema = StructType(
        [edges.schema[key], *StructType.fromDDL(f"polygons {POLYGONS_SCHEMA}")]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def stitch_polygons(boundary: pa.Table) -> pa.Table:
        x1, y1, x2, y2 = (boundary[name].to_pylist() for name in _ENDPOINT_COLUMNS)
        polygons = stitching.polygons(
            zip(zip(x1, y1, strict=True), zip(x2, y2, strict=True), strict=True)
        )
        return pa.table([boundary[key][:1], [polygons]], schema=arrow_schema)

    return (
        _extract_boundary_edges(noded, key, grid)
        .groupBy(key)
        .applyInArrow(stitch_polygons, schema)
    )


def _cancel_opposite_edges(edges: DataFrame, key: str) -> DataFrame:
    """Merge edges into distinct segments ``e`` with sorted endpoints and a nonzero ``weight`` (left minus right coverage)."""
    is_ascending = "(x1 < x2 OR x1 = x2 AND y1 < y2)"
    segment = f"if({is_ascending}, struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2)) AS e"
    signed = edges.where("x1 != x2 OR y1 != y2").selectExpr(
        key, segment, f"if({is_ascending}, weight, -weight) AS weight"
    )
    return (
        signed.groupBy(key, "e")
        .agg(F.sum("weight").alias("weight"))
        .where("weight != 0")
    )


def _split_at_intersections(segments: DataFrame, key: str, grid: Grid) -> DataFrame:
    """Split segments into edges that intersect only at their endpoints."""
    by_cell = _explode_to_grid_cells(segments, grid).select(key, *grid.key, "e")
    pairs = by_cell.withColumnRenamed("e", "a").join(
        by_cell.withColumnRenamed("e", "b"), [key, *grid.key]
    )
    signed_distances = {
        f"{q}{end}": _cross_product_sql(p, f"{q}.x{end}", f"{q}.y{end}")
        for p, q in ("ab", "ba")
        for end in "12"
    }
    straddles = "least({0}1, {0}2) < -{1} AND greatest({0}1, {0}2) > {1}".format
    crosses = f"{straddles('a', TOLERANCE)} AND {straddles('b', TOLERANCE)}"
    intersection = "a.{0}1 + (a.{0}2 - a.{0}1) * a1 / (a1 - a2)".format
    split_point = "if({}, struct({} AS e, {} AS x, {} AS y), null)".format
    split_points = [
        split_point(crosses, p, intersection("x"), intersection("y")) for p in "ab"
    ] + [
        split_point(f"abs({q}{end}) <= {TOLERANCE}", p, f"{q}.x{end}", f"{q}.y{end}")
        for p, q in ("ab", "ba")
        for end in "12"
    ]
    projection = "((x - e.x1) * (e.x2 - e.x1) + (y - e.y1) * (e.y2 - e.y1))"
    interior_points = (
        pairs.where(f"a < b AND b.x1 <= a.x2 + {TOLERANCE}")
        .withColumns(
            {name: expr(distance) for name, distance in signed_distances.items()}
        )
        .selectExpr(key, f"inline(array({', '.join(split_points)}))")
        .where(
            f"{projection} > 0 AND (x - e.x2) * (e.x2 - e.x1) + (y - e.y2) * (e.y2 - e.y1) < 0"
        )
    )
    endpoints = segments.selectExpr(
        "*", "inline(array(struct(e.x1 AS x, e.y1 AS y), struct(e.x2 AS x, e.y2 AS y)))"
    )
    # Snap points that differ only by rounding error to one vertex, preferring input vertices over computed ones.
    snap_window = Window.partitionBy(
        key, *[rint(col(axis) / TOLERANCE) for axis in "xy"]
    )
    vertex = F.min(struct(isnull("weight"), "x", "y")).over(snap_window)
    segment_window = Window.partitionBy(key, "e")
    return (
        endpoints.unionByName(interior_points, allowMissingColumns=True)
        .withColumn("start", vertex)
        .withColumn(
            "stop",
            lead("start").over(segment_window.orderBy(expr(projection), "x", "y")),
        )
        .withColumn("weight", F.max("weight").over(segment_window))
        .where("stop IS NOT NULL")
        .selectExpr(
            key,
            "start.x AS x1",
            "start.y AS y1",
            "stop.x AS x2",
            "stop.y AS y2",
            "weight",
        )
    )


def _extract_boundary_edges(segments: DataFrame, key: str, grid: Grid) -> DataFrame:
    """Return the segments with the interior on exactly one side, directed so that it is on the left.

    Each side's winding number is found by casting a ray north from the midpoint and summing the weights it crosses.
    """
    midpoints = segments.selectExpr(
        "*", "(e.x1 + e.x2) / 2 AS lon", "(e.y1 + e.y2) / 2 AS lat"
    )
    candidates = _explode_to_grid_columns(
        segments.where("e.x1 < e.x2"), grid
    ).selectExpr(key, "cell_lon", "e AS roof", "weight AS step")
    crosses_ray = f"roof.x1 <= lon AND lon < roof.x2 AND roof != e AND {interpolate_latitude_sql('roof', 'lon')} > lat"
    # The ray passes just east of a vertical segment, i.e. on its right; for any other segment it starts on the left.
    left_winding = "cover + if(e.x1 = e.x2, weight, 0)"
    directed_edge = "inline(array(if(weight > 0, e, struct(e.x2 AS x1, e.y2 AS y1, e.x1 AS x2, e.y1 AS y2))))"
    return (
        midpoints.withColumn("cell_lon", expr(grid.index_sql("lon")))
        .join(candidates, [key, "cell_lon"], "left")
        .groupBy(key, "cell_lon", "e", "weight")
        .agg(expr(f"-sum(if({crosses_ray}, step, 0)) AS cover"))
        .where(f"({left_winding} > 0) != ({left_winding} - weight > 0)")
        .selectExpr(key, directed_edge)
    )


def _explode_to_grid_columns(segments: DataFrame, grid: Grid) -> DataFrame:
    first = grid.index_sql(f"e.x1 - {TOLERANCE}")
    last = grid.index_sql(f"e.x2 + {TOLERANCE}")
    return segments.selectExpr("*", f"explode(sequence({first}, {last})) AS cell_lon")


def _explode_to_grid_cells(segments: DataFrame, grid: Grid) -> DataFrame:
    """Explode each segment into one row per grid cell that it touches."""
    clamped_lat = interpolate_latitude_sql("e", "least(greatest({0}, e.x1), e.x2)")
    lat_at = (
        f"if(e.x1 < e.x2 AND abs({{0}}) < {grid.extent}, {clamped_lat}, {{1}})".format
    )
    entry_lat = lat_at(f"west - {TOLERANCE}", "e.y1")
    exit_lat = lat_at(f"west + {grid.size + TOLERANCE}D", "e.y2")
    first = grid.index_sql(f"least(enters, leaves) - {TOLERANCE}")
    last = grid.index_sql(f"greatest(enters, leaves) + {TOLERANCE}")
    return (
        _explode_to_grid_columns(segments, grid)
        .withColumn("west", col("cell_lon") * grid.size)
        .selectExpr("*", f"{entry_lat} AS enters", f"{exit_lat} AS leaves")
        .selectExpr("*", f"explode(sequence({first}, {last})) AS cell_lat")
    )


def _cross_product_sql(edge: str, x: str, y: str) -> str:
    """Return SQL for the signed distance from a point to the line through an edge, positive on the left."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    return f"({dx} * ({y} - {edge}.y1) - {dy} * ({x} - {edge}.x1)) / hypot({dx}, {dy})"
