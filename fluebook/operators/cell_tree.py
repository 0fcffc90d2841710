"""An adaptive grid index for spatial joins that must not enumerate every pair of points.

A sparse cell stores its points individually. A dense cell stores a few bounding *balls*, one for
each occupied cell of the next finer grid, which hold the pre-aggregated metrics of their points.
A search accepts a ball fully inside its query region as one row, and expands only those that cross
the boundary. Each probe therefore joins to a bounded number of rows per cell, at any point density.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from fluebook.functions.columns import parse_exprs
from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.lineage import MaterializedTable, materialize, measure

LEAF_SIZE = 256
SPLITS_PER_AXIS = 4
PROBES_PER_TASK = 50_000

# Points that still share a cell at this depth are nearly coincident, and are compared individually.
_MAX_DEPTH = 12

# Maps each metric column to the aggregate function that merges it across points.
MergeFunctions = Mapping[str, Callable[[str], Column]]

# Takes the probes joined to the entries of their cells, and returns the accepted rows and the
# rows whose ball must be expanded.
TraversalRule = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class Grid:
    """Square or cubic cells over the columns ``axes``. Positions beyond ``extent`` fall in the outermost cells."""

    axes: tuple[str, ...]
    size: float
    extent: float

    @property
    def key(self) -> list[str]:
        """The key columns that identify a cell."""
        return [f"cell_{axis}" for axis in self.axes]

    def within_sql(self, position: str) -> str:
        """Return SQL that clamps a position along one axis to the grid's extent."""
        return f"least(greatest({position}, {-self.extent}D), {self.extent}D)"

    def index_sql(self, position: str) -> str:
        """Return SQL for the cell index of a position along one axis."""
        return f"floor({self.within_sql(position)} / {self.size}D)"

    def cell_of(self, prefix: str = "") -> dict[str, Column]:
        """Return the cell key columns for the position in the axis columns that start with ``prefix``."""
        return {
            f"cell_{axis}": expr(self.index_sql(prefix + axis)) for axis in self.axes
        }

    def cell_number(self, prefix: str = "") -> Column:
        """Encode the cell key as a single integer. The grid must have fewer than 2^63 cells."""
        cells_per_axis = 2 * math.ceil(self.extent / self.size) + 1
        return reduce(
            lambda acc, index: acc * cells_per_axis + index,
            self.cell_of(prefix).values(),
        )

    def finer(self) -> "Grid":
        """Return the grid for the next level, whose cells subdivide this grid's cells."""
        return replace(self, size=self.size / SPLITS_PER_AXIS)


@dataclass(frozen=True)
class _TreeLevel:
    grid: Grid
    leaves: MaterializedTable
    balls: MaterializedTable | None


def aggregate_by_key(
    df: DataFrame,
    key: Sequence[str],
    merge_functions: MergeFunctions,
    *extra_aggs: Column,
) -> DataFrame:
    """Group by ``key`` and aggregate each metric with its merge function."""
    return df.groupBy(*key).agg(
        *extra_aggs,
        *[merge(name).alias(name) for name, merge in merge_functions.items()],
    )


class CellTree:
    """A multi-level grid index over a table of points.

    ``points`` has one row per position and value of ``by``, with the metric columns named in ``merge_functions``.
    Index entries have a centre ``at_<axis>`` and a ``radius``, which is zero for a single point.
    """

    def __init__(
        self,
        points: DataFrame,
        grid: Grid,
        merge_functions: MergeFunctions,
        by: Sequence[str] = (),
        leaf_size: int = LEAF_SIZE,
    ):
        self._key = [*by, *grid.key]
        self._merges = merge_functions
        self._levels: list[_TreeLevel] = []

        remaining = points.selectExpr(
            *by, *[f"{axis} AS at_{axis}" for axis in grid.axes], *merge_functions
        )
        while True:
            level_points = measure(remaining.withColumns(grid.cell_of("at_")))
            dense_cells = measure(
                self._crowded_cells(level_points.frame, grid, leaf_size)
            )
            if not dense_cells.n_rows or len(self._levels) == _MAX_DEPTH:
                self._levels.append(_TreeLevel(grid, level_points, balls=None))
                return
            remaining = lookup_join(
                level_points.frame, dense_cells, self._key, "left_semi"
            )
            leaves = measure(
                lookup_join(level_points.frame, dense_cells, self._key, "left_anti")
            )
            self._levels.append(
                _TreeLevel(grid, leaves, measure(self._balls(remaining, grid.finer())))
            )
            grid = grid.finer()

    def search(self, probes: DataFrame, traversal_rule: TraversalRule) -> DataFrame:
        """Traverse the tree and return the accepted rows. A probe has one row per top-level cell that it touches."""
        results = []
        for level in self._levels:
            # The radius is a literal here, so that Spark prunes this join when filtering for balls to expand.
            candidates = lookup_join(probes, level.leaves, self._key).withColumn(
                "radius", lit(0.0)
            )
            if level.balls:
                candidates = candidates.unionByName(
                    lookup_join(probes, level.balls, self._key)
                )
            accepted, to_expand = traversal_rule(candidates)
            results.append(accepted)
            if level.balls:
                child_probes = to_expand.filter("radius > 0").withColumns(
                    level.grid.finer().cell_of("at_")
                )
                probes = materialize(child_probes.select(probes.columns))
        return union_by_name(results)

    def totals(
        self,
        probes: DataFrame,
        key: Sequence[str],
        with_depth: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Aggregate the metrics of all points inside each probe's query region. Empty regions produce no row.

        ``with_depth`` adds ``depth``: the signed distance from an entry's centre to the boundary, negative outside.
        """

        def classify_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
            candidates = with_depth(candidates)
            return candidates.filter("depth >= radius"), candidates.filter(
                "depth < radius AND depth >= -radius"
            )

        return aggregate_by_key(
            self.search(probes, classify_candidates), key, self._merges
        )

    def _crowded_cells(
        self, points: DataFrame, grid: Grid, leaf_size: int
    ) -> DataFrame:
        """Find cells over ``leaf_size``, except those whose points all clamp to one position and cannot be split."""
        position_hash = f"xxhash64({', '.join(grid.within_sql(f'at_{axis}') for axis in grid.axes)})"
        is_dense = expr(
            f"count(*) > {leaf_size} AND min({position_hash}) != max({position_hash}) AS is_crowded"
        )
        return (
            points.groupBy(self._key)
            .agg(is_dense)
            .filter("is_crowded")
            .select(self._key)
        )

    def _balls(self, points: DataFrame, child_grid: Grid) -> DataFrame:
        child_key = {
            f"inner_{name}": cell for name, cell in child_grid.cell_of("at_").items()
        }
        centre = [
            f"min(at_{axis}) / 2 + max(at_{axis}) / 2 AS at_{axis}"
            for axis in child_grid.axes
        ]
        squared_diagonal = " + ".join(
            f"pow(max(at_{axis}) - min(at_{axis}), 2)" for axis in child_grid.axes
        )
        bounds = parse_exprs(*centre, f"sqrt({squared_diagonal}) / 2 AS radius")
        return aggregate_by_key(
            points.withColumns(child_key),
            [*self._key, *child_key],
            self._merges,
            *bounds,
        ).drop(*child_key)
