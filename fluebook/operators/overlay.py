"""Polygon areas and intersection areas, in planar degrees, computed without constructing clipped polygons.

A polygon is represented by its *boundary edges*: the non-vertical edges, from west ``(x1, y1)`` to east ``(x2, y2)``,
with ``sign`` +1 if the interior lies below and -1 if above. Along any meridian, two polygons overlap by the length

    -1/2 * sum over all pairs of their boundary edges of sign * sign * |difference in latitude|

so their intersection area is a sum of simple integrals over edge pairs: a join and an aggregation. The sum is
continuous in the coordinates, so shared borders, touching corners and holes need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, posexplode

from fluebook.functions.columns import parse_exprs
from fluebook.functions.rings import is_valid_ring, interpolate_latitude_sql, ring_edges
from fluebook.operators.cell_tree import Grid
from fluebook.operators.joins import lookup_join

# Polygons are joined on narrow, tall cells: the narrower a strip, the fewer edge pairs it contains.
_LON_STRIP_GRID = Grid(("lon",), size=0.5, extent=181.0)
_LAT_BAND_GRID = Grid(("lat",), size=10.0, extent=91.0)

# Approximate number of vertices per slab when searching a ring for self-intersections.
_VERTICES_PER_SLAB = 16

# Differences below this are treated as rounding errors.
_EPSILON = 1e-12

_EASTWARD_EDGE_SQL = "if(x1 < x2, struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2))"


def build_polygon_boundaries(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build signed boundary edges from directed edges that have the polygon's interior on their left."""
    eastward = edges.filter("x1 != x2").selectExpr(
        *keys, f"{_EASTWARD_EDGE_SQL} AS rim", "if(x1 < x2, -1, 1) AS sign"
    )
    return eastward.select(*keys, "rim.*", "sign")


def build_even_odd_boundaries(rings: DataFrame, key: str) -> DataFrame:
    """Build each ``ring``'s boundary edges by the even-odd rule, for any winding, self-intersection or self-overlap.

    An edge is an upper boundary where an even number of the ring's edges pass above it, and a lower one elsewhere.
    It is therefore split wherever another edge starts or stops being above it. Invalid rings produce no rows.
    """
    slab_sql = (
        f"floor((e.{{}} - west) / width * (n_vertices div {_VERTICES_PER_SLAB}))".format
    )
    extent = (
        "array_min(ring.lon) AS west",
        "array_max(ring.lon) - array_min(ring.lon) AS width",
    )
    edges = (
        rings.filter(is_valid_ring("ring"))
        .select(
            key,
            *parse_exprs(*extent, "size(ring) AS n_vertices"),
            posexplode(ring_edges("ring")).alias("number", "e"),
        )
        .select("*", "e.*")
        .filter("x1 != x2")
        .withColumn("e", expr(_EASTWARD_EDGE_SQL).withField("number", col("number")))
        .withColumn("e", col("e").withField("first_slab", expr(slab_sql("x1"))))
        .selectExpr(
            key, f"explode(sequence(e.first_slab, {slab_sql('x2')})) AS slab", "e"
        )
    )
    pairs = edges.toDF(key, "slab", "a").join(
        edges.toDF(key, "slab", "b").hint("merge"), [key, "slab"]
    )
    crossing_lon = (
        "least(east, west + (east - west) * west_gap / (west_gap - east_gap))"
    )
    # For coincident edges, the later one counts as above. An edge is never above itself.
    b_above_interval = f"""CASE
        WHEN west_gap > {_EPSILON} AND east_gap < -{_EPSILON} THEN array(west, {crossing_lon})
        WHEN west_gap < -{_EPSILON} AND east_gap > {_EPSILON} THEN array({crossing_lon}, east)
        WHEN least(west_gap, east_gap) < -{_EPSILON} THEN array()
        WHEN greatest(west_gap, east_gap) > {_EPSILON} OR b.number > a.number THEN array(west, east)
        ELSE array(west, west)
    END"""
    split_points = (
        _with_vertical_gaps(pairs.filter("slab = greatest(a.first_slab, b.first_slab)"))
        .selectExpr(key, "a", f"explode({b_above_interval}) AS turn")
        .groupBy(key, "a", "turn")
        .count()
        .groupBy(key, "a")
        .agg(
            expr(
                "sort_array(collect_list(turn) FILTER (WHERE `count` % 2 = 1)) AS turns"
            )
        )
    )
    segments_sql = "posexplode(zip_with(array(a.x1) || turns, turns || array(a.x2), (west, east) -> struct(west, east)))"
    segments = split_points.selectExpr(key, "a", segments_sql).filter(
        "col.west < col.east"
    )
    return segments.selectExpr(
        key, *_clip_edge_sql("a", "col.west", "col.east"), "1 - pos % 2 * 2 AS sign"
    )


def compute_polygon_areas(boundaries: DataFrame, key: str) -> DataFrame:
    """Compute the ``area`` of each polygon, dropping those with zero area."""
    area = expr("sum(sign * (x2 - x1) * (y1 + y2) / 2) AS area")
    return boundaries.groupBy(key).agg(area).filter(col("area") > _EPSILON)


def compute_intersection_areas(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Compute the intersection ``area`` of nearby polygons, given as boundary edges, up to rounding errors.

    Both sides may be large. Any extra column on a side divides its polygons into closed parts, such as islands.
    """
    right_cells = _partition_by_cell(right).selectExpr(
        right_key, "strip", "band", "body AS other"
    )
    candidates = lookup_join(
        _partition_by_cell(left), right_cells, ["strip", "band"]
    ).filter(
        f"""body.south < other.north AND other.south < body.north
        AND band = {_LAT_BAND_GRID.index_sql("greatest(body.south, other.south)")}"""
    )
    pairs = candidates.withColumn("a", explode("body.rims")).withColumn(
        "b", explode("other.rims")
    )
    abs_sum = "(abs(west_gap) + abs(east_gap))"
    square_sum = "(west_gap * west_gap + east_gap * east_gap)"
    mean_gap = f"if(west_gap * east_gap < 0, {square_sum} / {abs_sum}, {abs_sum}) / 2"
    area = expr(f"-sum(a.sign * b.sign * (east - west) * {mean_gap}) / 2 AS area")
    return _with_vertical_gaps(pairs).groupBy(left_key, right_key).agg(area)


def _partition_by_cell(boundaries: DataFrame) -> DataFrame:
    """Clip each polygon to one closed ``body`` per ``strip``, replicated for each ``band`` it overlaps."""
    keys = boundaries.drop("x1", "y1", "x2", "y2", "sign").columns
    first = _LON_STRIP_GRID.index_sql("e.x1")
    last = _LON_STRIP_GRID.index_sql("e.x2")
    west = f"if(strip = {first}, e.x1, strip * width)"
    east = f"if(strip = {last}, e.x2, (strip + 1) * width)"
    body_sql = """struct(
        min(least(y1, y2)) AS south, max(greatest(y1, y2)) AS north, collect_list(struct(x1, y1, x2, y2, sign)) AS rims
    ) AS body"""
    bands_sql = f"explode(sequence({_LAT_BAND_GRID.index_sql('body.south')}, {_LAT_BAND_GRID.index_sql('body.north')})) AS band"
    return (
        boundaries.selectExpr(
            *keys,
            "sign",
            "struct(x1, y1, x2, y2) AS e",
            f"{_LON_STRIP_GRID.size}D AS width",
        )
        .selectExpr("*", f"explode(sequence({first}, {last})) AS strip")
        .selectExpr("*", f"{west} AS west", f"{east} AS east")
        .selectExpr(*keys, "strip", "sign", *_clip_edge_sql("e", "west", "east"))
        .groupBy(*keys, "strip")
        .agg(expr(body_sql))
        .selectExpr("*", bands_sql)
    )


def _with_vertical_gaps(pairs: DataFrame) -> DataFrame:
    """Keep edge pairs that overlap in longitude, adding the height of ``b`` above ``a`` at ``west`` and ``east``."""
    gaps = [
        f"{interpolate_latitude_sql('b', end)} - {interpolate_latitude_sql('a', end)} AS {end}_gap"
        for end in ("west", "east")
    ]
    overlapping = pairs.selectExpr(
        "*", "greatest(a.x1, b.x1) AS west", "least(a.x2, b.x2) AS east"
    ).filter("west < east")
    return overlapping.selectExpr("*", *gaps)


def _clip_edge_sql(edge: str, west: str, east: str) -> list[str]:
    return [
        f"{west} AS x1",
        f"{interpolate_latitude_sql(edge, west)} AS y1",
        f"{east} AS x2",
        f"{interpolate_latitude_sql(edge, east)} AS y2",
    ]
