"""Assemble the unordered edges of a boundary into polygons."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

Point = tuple[float, float]
Edge = tuple[Point, Point]
Ring = list[Point]


def polygons(edges: Iterable[Edge]) -> list[list[Ring]]:
    """Build the polygons to the left of directed edges, each as its exterior ring followed by its holes.

    Edges may only intersect at their endpoints.
    """
    rings = sorted(_trace_rings(edges))
    parts = sorted(
        ([ring] for ring in rings if _signed_area(ring) > 0),
        key=lambda part: _signed_area(part[0]),
    )
    exteriors = [np.array(part[0]) for part in parts]
    bboxes = np.array(
        [[exterior.min(axis=0), exterior.max(axis=0)] for exterior in exteriors]
    )
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        # An edge's midpoint lies on no other ring. Assign the hole to the smallest polygon that contains it.
        midpoint = np.mean(hole[:2], axis=0)
        candidates = np.flatnonzero(
            ((bboxes[:, 0] < midpoint) & (midpoint < bboxes[:, 1])).all(axis=1)
        )
        parts[
            min(
                index
                for index in candidates
                if _contains_point(exteriors[index], midpoint)
            )
        ].append(hole)
    return sorted(parts)


def _trace_rings(edges: Iterable[Edge]) -> Iterator[Ring]:
    """Yield simple closed rings, each starting at its lexicographically smallest vertex.

    Taking the sharpest left turn keeps the traversal on the same polygon. Revisiting a vertex closes a ring.
    """
    unvisited = set(edges)
    successors = defaultdict(list)
    for start, end in unvisited:
        successors[start].append(end)
    for start, end in sorted(unvisited):
        path: dict[Point, None] = {}
        while (start, end) in unvisited:
            unvisited.remove((start, end))
            path[start] = None
            reversed_ring = []
            while end in path:
                reversed_ring.append(path.popitem()[0])
            if reversed_ring:
                min_index = reversed_ring.index(min(reversed_ring))
                yield (reversed_ring[min_index:] + reversed_ring[: min_index + 1])[::-1]
            start, end = end, max(
                successors[end],
                key=lambda after: _turn_angle(start, end, after),
                default=None,
            )
        if path:
            raise ValueError(f"An outline does not close at {start}.")


def _turn_angle(before: Point, vertex: Point, after: Point) -> float:
    (ax, ay), (bx, by) = (vertex[0] - before[0], vertex[1] - before[1]), (
        after[0] - vertex[0],
        after[1] - vertex[1],
    )
    return math.atan2(ax * by - ay * bx, ax * bx + ay * by)


def _signed_area(ring: Ring) -> float:
    """Return the signed area, which is positive for a counterclockwise ring."""
    return (
        math.fsum(
            (a[0] - b[0]) * (a[1] + b[1] - 2 * ring[0][1]) for a, b in pairwise(ring)
        )
        / 2
    )


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    (x1, y1), (x2, y2) = (ring[:-1] - point).T, (ring[1:] - point).T
    crossings = ((y1 > 0) != (y2 > 0)) & ((x1 * y2 > x2 * y1) == (y2 > y1))
    return crossings.sum() % 2 == 1
