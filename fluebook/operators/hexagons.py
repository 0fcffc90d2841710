"""A planar hexagonal grid, indexed by the axial coordinates ``q`` and ``r``."""

import math

from pyspark.sql import DataFrame

# Offsets in (q, r) from a hexagon to its six neighbours.
NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1))

_TIE_TOLERANCE = 1e-9

# Offsets of the four candidate centres, which form a rhombus around a point, in tie-breaking order.
_CORNER_OFFSETS = ((0, 0), (0, 1), (1, 0), (1, 1))


def with_hexagon(points: DataFrame, width: float) -> DataFrame:
    """Add ``q`` and ``r`` of the centre nearest to ``x`` and ``y``; ties go to the smallest ``q``, then ``r``.

    Hexagon (q, r) has its centre at ``x = width * (q + r / 2)``, ``y = width * sqrt(3) / 2 * r``.
    """
    row_height = width / 2 * math.sqrt(3)
    distances = {
        f"_to_{dq}{dr}": f"hypot(x - {width}D * (_q + {dq} + (_r + {dr}) / 2), y - {row_height}D * (_r + {dr}))"
        for dq, dr in _CORNER_OFFSETS
    }
    nearest_cases = " ".join(
        f"WHEN _to_{dq}{dr} <= least({', '.join(distances)}) + {_TIE_TOLERANCE} THEN array(_q + {dq}, _r + {dr})"
        for dq, dr in _CORNER_OFFSETS
    )
    return (
        points.selectExpr(
            "*",
            f"floor(x / {width}D - y / {row_height}D / 2) AS _q",
            f"floor(y / {row_height}D) AS _r",
        )
        .selectExpr(
            "*", *[f"{distance} AS {name}" for name, distance in distances.items()]
        )
        .selectExpr("*", f"CASE {nearest_cases} END AS _hexagon")
        .selectExpr("*", "int(_hexagon[0]) AS q", "int(_hexagon[1]) AS r")
        .drop("_q", "_r", "_hexagon", *distances)
    )
