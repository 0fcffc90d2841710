"""Point-in-polygon joins, in planar degrees, using the even-odd rule. Points on a boundary count as outside.

Polygons are partitioned into grid cells, so points are matched with an equi-join and tested only against
the few nearby edges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lead

from fluebook.functions.columns import evaluate_once, parse_exprs
from fluebook.functions.rings import (
    TOLERANCE,
    signed_distance_sql,
    is_near_latitude_sql,
    is_valid_ring,
    ring_bounds,
    ring_edges,
)
from fluebook.operators.cell_tree import (
    LEAF_SIZE,
    PROBES_PER_TASK,
    CellTree,
    Grid,
    MergeFunctions,
    aggregate_by_key,
)
from fluebook.operators.joins import lookup_join, spread
from fluebook.operators.lineage import measure

LON_LAT_GRID = Grid(("lon", "lat"), size=1.0, extent=181.0)


class PolygonIndex:
    """A spatial index of named polygons, built once and reused for point lookups.

    ``rings`` has one row per ring: the polygon's ``code``, the ``part`` whose exterior or hole
    the ring describes, and the ``ring``.
    """

    def __init__(self, rings: DataFrame, reach: float, grid: Grid = LON_LAT_GRID):
        self._reach, self._grid = reach, grid
        pieces = cover(rings, ["code", "part"], reach, grid)
        self._cells = measure(
            pieces.groupBy(grid.key).agg(
                expr("collect_list(struct(code, piece.*)) AS _pieces")
            )
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``containing`` and ``nearest`` to rows with ``lon`` and ``lat``, without regrouping them.

        ``containing`` lists the polygons that strictly contain the point. If there are none, ``nearest``
        is the polygon with the closest boundary less than ``reach`` away; ties go to the lowest code.
        """
        pieces = "coalesce(_pieces, array())"
        containing = f"filter({pieces}, p -> {_piece_depth_sql('p', 'lon', 'lat', '0')} > {TOLERANCE}).code"
        distance = f"abs({_piece_depth_sql('p', 'lon', 'lat', f'{self._reach}D')})"
        closest_code = f"array_min(filter(near, n -> n.gap <= array_min(near.gap) + {TOLERANCE}).code)"
        # SQL has no local variables; transforming a one-element array binds a name to a value and evaluates it once.
        nearest = f"""transform(
            array(transform({pieces}, p -> struct(p.code, {distance} AS gap))),
            near -> if(array_min(near.gap) < {self._reach}D, {closest_code}, null))[0]"""
        result_sql = f"""inline(transform(array({containing}), codes -> struct(
            if(size(codes) > 1, array_distinct(codes), codes) AS containing,
            if(size(codes) = 0, {nearest}, null) AS nearest)))"""
        joined = lookup_join(
            points.withColumns(self._grid.cell_of()),
            self._cells,
            self._grid.key,
            "left",
        )
        return joined.selectExpr("*", result_sql).drop("_pieces", *self._grid.key)


def aggregate_points_in_rings(
    areas: DataFrame,
    key: str,
    points: DataFrame,
    merge_funcs: MergeFunctions,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Aggregate the ``points`` inside each area's ``ring``. Areas without points produce no row.

    Both tables may be large. Dense clusters are pre-aggregated once and reused by every area that contains them.
    """
    tree = CellTree(
        aggregate_by_key(points, LON_LAT_GRID.axes, merge_funcs),
        LON_LAT_GRID,
        merge_funcs,
        leaf_size=leaf_size,
    )
    bounds = ring_bounds("ring")
    pieces = measure(
        cover(areas.filter(is_valid_ring("ring")).withColumns(bounds), [key, *bounds])
    )

    def with_depth(candidates: DataFrame) -> DataFrame:
        in_bounds = [
            f"at_{axis} BETWEEN {axis}_min - radius AND {axis}_max + radius"
            for axis in LON_LAT_GRID.axes
        ]
        depth = expr(
            f"{_piece_depth_sql('piece', 'at_lon', 'at_lat', 'radius')} - {TOLERANCE}"
        )
        # Only edges that overlap a bounding ball's latitude range can affect the points inside it.
        relevant_edges = expr(
            f"filter(piece.edges, e -> {is_near_latitude_sql('at_lat', 'radius')})"
        )
        return (
            candidates.filter(" AND ".join(in_bounds))
            .withColumn("depth", evaluate_once(depth))
            .withColumn("piece", col("piece").withField("edges", relevant_edges))
        )

    return tree.totals(
        spread(pieces, PROBES_PER_TASK, key, *LON_LAT_GRID.key), [key], with_depth
    )


def cover(
    rings: DataFrame, keys: Sequence[str], reach: float = 0.0, grid: Grid = LON_LAT_GRID
) -> DataFrame:
    """Return one row per polygon and grid cell that it covers or comes within ``reach`` of.

    ``rings`` has the polygon's ``keys`` and a ``ring``; holes are additional rows. The ``piece`` struct holds
    everything needed to count the crossings of an eastward ray cast from a point in the cell:

    - ``edges`` are the edges in or near the cell. A fully interior cell has none.
    - Edges further east form chains that end only where they connect to one of the cell's own edges.
      Their crossing count therefore changes parity only at those latitudes, the ``exits``.
    - ``odd`` is that parity north of all exits.
    """
    cell_east = f"(cell_lon + 1) * {grid.size}D"
    exits = ", ".join(
        f"collect_list(y{end}) FILTER (WHERE x{end} > {cell_east})" for end in (1, 2)
    )
    exits_above_floor = " + ".join(
        f"count_if(x{end} > {cell_east} AND y{end} > floor)" for end in (1, 2)
    )
    boundary_cells = (
        _edges_by_cell(rings, keys, reach + 2 * TOLERANCE, grid)
        .groupBy(*keys, "cell_lat", "cell_lon")
        .agg(
            *parse_exprs(
                "collect_list(struct(x1, y1, x2, y2)) AS edges",
                f"concat({exits}) AS exits",
                f"{exits_above_floor} AS exits_above_floor",
                "count_if(is_first_cell AND y1 <= floor AND floor < y2) AS floor_crossings",
            )
        )
    )
    # A closed ring crosses a grid row's southern border an even number of times, so the crossings up to a cell
    # have the same parity as those beyond it.
    scanline_window = Window.partitionBy(*keys, "cell_lat").orderBy("cell_lon")
    scanned = boundary_cells.withColumns(
        {
            "so_far": F.sum("floor_crossings").over(scanline_window),
            "next_touched": lead("cell_lon").over(scanline_window),
        }
    )
    fill_sql = "explode(sequence(cell_lon, if(so_far % 2 = 1, next_touched - 1, cell_lon))) AS filled"
    piece_sql = """if(filled = cell_lon,
        struct((so_far + exits_above_floor) % 2 = 1 AS odd, exits, edges),
        struct(true AS odd, array() AS exits, array() AS edges)) AS piece"""
    return scanned.selectExpr("*", fill_sql).selectExpr(
        *keys, "filled AS cell_lon", "cell_lat", piece_sql
    )


def _edges_by_cell(
    rings: DataFrame, keys: Sequence[str], margin: float, grid: Grid
) -> DataFrame:
    """Return one row per edge and cell within ``margin`` of it, with the cell's southern latitude as ``floor``."""
    first_row = grid.index_sql(f"y1 - {margin}D")
    last_row = grid.index_sql(f"y2 + {margin}D")
    south = f"if(cell_lat = {first_row}, y1, greatest(y1, floor - {margin}D))"
    north = f"if(cell_lat = {last_row}, y2, least(y2, floor + {grid.size + margin}D))"
    entry_lon = f"coalesce(x1 + try_divide({south} - y1, y2 - y1) * (x2 - x1), x1)"
    exit_lon = f"coalesce(x1 + try_divide({north} - y1, y2 - y1) * (x2 - x1), x2)"
    first_column = grid.index_sql(f"least(enters, leaves) - {margin}D")
    last_column = grid.index_sql(f"greatest(enters, leaves) + {margin}D")
    return (
        rings.select(*keys, inline(ring_edges("ring")))
        .selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS cell_lat")
        .repartition(*keys, "cell_lat")
        .selectExpr("*", f"cell_lat * {grid.size}D AS floor")
        .selectExpr("*", f"{entry_lon} AS enters", f"{exit_lon} AS leaves")
        .selectExpr(
            "*", f"explode(sequence({first_column}, {last_column})) AS cell_lon"
        )
        .selectExpr("*", f"cell_lon = {first_column} AS is_first_cell")
    )


def _piece_depth_sql(piece: str, lon: str, lat: str, reach: str) -> str:
    east_parity = f"aggregate({piece}.exits, {piece}.odd, (parity, exit_lat) -> parity != (exit_lat > {lat}))"
    return signed_distance_sql(f"{piece}.edges", lon, lat, reach, east_parity)
