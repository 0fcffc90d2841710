"""Reference polygon areas by slab decomposition: split at every vertex and edge intersection, then sum trapezoids."""

from collections.abc import Callable, Sequence
from itertools import pairwise, takewhile
from math import inf


def reference_area(
    shapes: Sequence[Sequence],
    predicate: Callable = all,
    west: float = -inf,
    east: float = inf,
) -> float:
    """Return the area of the shapes' intersection (``all``) or union (``any``) between two longitudes.

    Each shape is a list of rings, filled using the even-odd rule.
    """
    edges = sorted(
        (*sorted([tuple(a), tuple(b)]), shape_index)
        for shape_index, rings in enumerate(shapes)
        for ring in rings
        for a, b in pairwise([*ring, ring[0]])
        if a[0] != b[0] and min(a[0], b[0]) < east and max(a[0], b[0]) > west
    )
    slab_boundaries = {endpoint[0] for edge in edges for endpoint in edge[:2]}
    for edge_index, edge in enumerate(edges):
        for other in takewhile(
            lambda candidate, edge=edge: candidate[0][0] < edge[1][0],
            edges[edge_index + 1 :],
        ):
            low = other[0][0]
            high = min(edge[1][0], other[1][0])
            low_gap = _interpolate_y(edge, low) - _interpolate_y(other, low)
            high_gap = _interpolate_y(edge, high) - _interpolate_y(other, high)
            if low_gap * high_gap < 0:
                slab_boundaries.add(low + (high - low) * low_gap / (low_gap - high_gap))

    area = 0.0
    for left, right in pairwise(
        sorted({min(max(x, west), east) for x in slab_boundaries})
    ):
        mid_x, inside = (left + right) / 2, [False] * len(shapes)
        crossings = sorted(
            (_interpolate_y(edge, mid_x), edge[2])
            for edge in edges
            if edge[0][0] <= mid_x < edge[1][0]
        )
        for (low, shape_index), (high, _) in pairwise(crossings):
            inside[shape_index] ^= True
            area += predicate(inside) * (high - low) * (right - left)
    return area


def _interpolate_y(edge: tuple, x: float) -> float:
    (x1, y1), (x2, y2), _ = edge
    return y1 + (y2 - y1) * (x - x1) / (x2 - x1)
