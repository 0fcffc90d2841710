"""Planar geometry for polygon rings, in degrees. A ring is an implicitly closed array of ``struct<lon, lat>``.

Arguments are SQL strings so that these expressions can be nested inside each other's lambda functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Within this tolerance in degrees, a point is considered on an edge and two distances are considered equal.
TOLERANCE = 1e-9

# Multipolygon schema: an array of polygons, each an exterior ring followed by its holes.
POLYGONS_SCHEMA = "array<array<array<struct<lon: double, lat: double>>>>"


def is_valid_ring(ring: str) -> Column:
    """Return whether a ring has at least three vertices and only finite coordinates."""
    is_finite = "abs(v.lon) < double('inf') AND abs(v.lat) < double('inf')"
    return F.expr(f"(size({ring}) >= 3 AND forall({ring}, v -> {is_finite})) IS TRUE")


def ring_bounds(ring: str) -> dict[str, Column]:
    """Return a ring's bounding box as the columns ``lon_min``, ``lon_max``, ``lat_min`` and ``lat_max``."""
    return {
        f"{axis}_{agg}": F.expr(f"array_{agg}({ring}.{axis})")
        for axis in ("lon", "lat")
        for agg in ("min", "max")
    }


def ring_edges(ring: str) -> Column:
    """Return a ring's edges as ``struct<x1, y1, x2, y2>``, each directed from south to north."""
    edge_sql = (
        "struct({0}.lon AS x1, {0}.lat AS y1, {1}.lon AS x2, {1}.lat AS y2)".format
    )
    return F.expr(
        _map_vertex_pairs_sql(
            ring, f"if(a.lat <= b.lat, {edge_sql('a', 'b')}, {edge_sql('b', 'a')})"
        )
    )


def oriented_edges(ring: str, counterclockwise: str) -> Column:
    """Return a ring's edges as ``struct<x1, y1, x2, y2>``, directed according to the requested winding order."""
    edge_sql = (
        "struct({0}.lon AS x1, {0}.lat AS y1, {1}.lon AS x2, {1}.lat AS y2)".format
    )
    forward = _map_vertex_pairs_sql(ring, edge_sql("a", "b"))
    backward = _map_vertex_pairs_sql(ring, edge_sql("b", "a"))
    return F.expr(
        f"if(({_signed_area_sql(ring)} > 0) = ({counterclockwise}), {forward}, {backward})"
    )


def ring_area_sql(ring: str) -> str:
    """Build SQL for the area of a ring in square degrees, regardless of winding order."""
    return f"abs({_signed_area_sql(ring)})"


def ring_length_sql(ring: str) -> str:
    """Build SQL for the perimeter of a ring in degrees."""
    return f"aggregate({_map_vertex_pairs_sql(ring, 'hypot(a.lon - b.lon, a.lat - b.lat)')}, 0D, (so_far, side) -> so_far + side)"


def interpolate_latitude_sql(edge: str, lon: str) -> str:
    """Build SQL to interpolate a non-vertical edge's latitude at a longitude. The result is exact at both endpoints."""
    lat_offset = (
        f"({lon} - {edge}.x1) / ({edge}.x2 - {edge}.x1) * ({edge}.y2 - {edge}.y1)"
    )
    return f"if({lon} = {edge}.x2, {edge}.y2, {edge}.y1 + {lat_offset})"


def contains_point(edges: str, lon: str = "lon", lat: str = "lat") -> Column:
    """Return whether a point is strictly inside the polygon given by :func:`ring_edges`, using the even-odd rule."""
    return F.expr(f"{signed_distance_sql(edges, lon, lat)} > {TOLERANCE}")


def signed_distance_sql(
    edges: str,
    lon: str,
    lat: str,
    max_distance: str = "0",
    initial_parity: str = "false",
) -> str:
    """Build SQL for the signed distance from a point to a polygon boundary: positive inside, negative outside.

    The distance is exact up to ``max_distance``; beyond that it is only known to exceed it, because edges
    further north or south are skipped. If ``edges`` is only part of the boundary, ``initial_parity`` indicates
    whether the omitted edges cross the eastward ray from the point an odd number of times.
    """
    dx, dy = "(e.x2 - e.x1)", "(e.y2 - e.y1)"
    px = f"({lon} - e.x1)"
    py = f"({lat} - e.y1)"
    qx = f"({lon} - e.x2)"
    qy = f"({lat} - e.y2)"
    crosses_ray = f"e.y1 <= {lat} AND {lat} < e.y2 AND {px} * {dy} < {py} * {dx}"
    distance = f"""CASE
        WHEN {px} * {dx} + {py} * {dy} <= 0 THEN hypot({px}, {py})
        WHEN {qx} * {dx} + {qy} * {dy} >= 0 THEN hypot({qx}, {qy})
        ELSE try_divide(abs({px} * {dy} - {py} * {dx}), hypot({dx}, {dy}))
    END"""
    updated = (
        f"if({crosses_ray}, -1, 1) * sign(so_far) * least(abs(so_far), {distance})"
    )
    merge_expr = f"if({is_near_latitude_sql(lat, max_distance)}, {updated}, so_far)"
    return f"aggregate({edges}, if({initial_parity}, double('inf'), double('-inf')), (so_far, e) -> {merge_expr})"


def is_near_latitude_sql(lat: str, max_distance: str) -> str:
    """Build a SQL predicate that checks whether edge ``e`` is within ``max_distance`` of a latitude."""
    margin = f"({max_distance} + {2 * TOLERANCE})"
    return f"e.y1 <= {lat} + {margin} AND e.y2 >= {lat} - {margin}"


def _signed_area_sql(ring: str) -> str:
    trapezoids = _map_vertex_pairs_sql(ring, "(a.lon - b.lon) * (a.lat + b.lat) / 2")
    return f"aggregate({trapezoids}, 0D, (so_far, trapezoid) -> so_far + trapezoid)"


def _map_vertex_pairs_sql(ring: str, expr: str) -> str:
    """Build SQL for an array of ``expr`` evaluated on each pair of consecutive vertices ``a`` and ``b``."""
    next_vertices = f"concat(slice({ring}, 2, array_size({ring})), slice({ring}, 1, 1))"
    return f"zip_with({ring}, {next_vertices}, (a, b) -> {expr})"
