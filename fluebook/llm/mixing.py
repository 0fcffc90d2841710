"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Spark aggregates token counts per *cell* (a combination of categories). Iterative proportional fitting, or raking
(Deming and Stephan, 1940), rescales the cells' sampling rates one margin at a time until all margins converge.
Each document is then sampled at its cell's rate, capped at 1.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    greatest,
    least,
    lit,
    ln,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fluebook.llm.hash_arrays import distinct
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize_as_table, measure, release

TOKEN_SHARE = 0.5
TOLERANCE = 1e-9

# Cell tables larger than this are raked with Spark jobs instead of in memory. Both paths give the same result.
IN_MEMORY_BYTES = 64 << 20

_MAX_SWEEPS = 500

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """Target distribution for one column. Values are cast to string, and null maps to the category ``""``.

    If ``weights`` is set, tokens are allocated proportionally and unlisted categories get none. Otherwise, a
    category's weight is its token count raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 0.5

    def weight(self, category: Column, n_tokens: Column) -> Column:
        """Return the weight of a category with the given token count."""
        if self.weights is None:
            return n_tokens**self.exponent
        names = lit(list(map(str, self.weights)))
        weights = lit(list(map(float, self.weights.values())))
        return coalesce(
            map_from_arrays(names, weights).cast("map<string, double>")[category],
            lit(0.0),
        )


MARGINS = (
    Margin("source", exponent=0.3),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.5),
)


@dataclass(frozen=True)
class Mixture:
    """Sampling ``probability`` per cell. ``miss`` is the largest deviation from a target as a fraction of the budget."""

    margins: Sequence[Margin]
    cells: DataFrame
    miss: float


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin] = MARGINS,
    token_share: float = TOKEN_SHARE,
    tolerance: float = TOLERANCE,
    in_memory_bytes: int = IN_MEMORY_BYTES,
) -> Mixture:
    """Fit sampling rates to a budget of ``token_share`` of total ``n_tokens``. Null and negative counts are treated as 0.

    Sampling is without replacement, so a category with fewer tokens than its target is included in full and the
    shortfall is redistributed. Conflicting targets are met as closely as raking allows, and a warning is logged.
    """
    if not 0 <= token_share <= 1 or any(
        w < 0 for margin in margins for w in (margin.weights or {}).values()
    ):
        raise ValueError(
            "The share of tokens must be from 0 to 1, and no weight may be negative."
        )
    categories = _category_columns(margins)
    axes = dict(zip(categories, margins, strict=True))
    token_sum = F.sum(greatest("n_tokens", lit(0))).cast("double")
    is_eligible = (
        least(
            lit(1.0),
            *[margin.weight(F.col(axis), lit(1.0)) for axis, margin in axes.items()],
        )
        > 0
    )
    cell_totals = (
        docs.withColumns(categories).groupBy(*axes).agg(token_sum.alias("n_tokens"))
    )
    cell_totals = materialize_as_table(
        cell_totals.withColumn(
            "supply", when(is_eligible, F.col("n_tokens")).otherwise(0.0)
        )
    )
    budget = (
        cell_totals.select(
            least(token_share * F.sum("n_tokens"), F.sum("supply"))
        ).first()[0]
        or 0.0
    )

    cells = cell_totals
    for axis, margin in axes.items():
        cells = lookup_join(
            cells, _compute_targets(cell_totals, axis, margin, budget), [axis]
        )
    cells = measure(cells.filter(" AND ".join(f"{axis}_target > 0" for axis in axes)))
    rake_fn = _rake_in_memory if cells.n_bytes <= in_memory_bytes else _rake_by_joins
    raked_cells, max_gap = rake_fn(cells.frame, list(axes), tolerance * budget)
    if (relative_gap := max_gap / (budget or 1)) > max(tolerance, 0.001):
        _log.warning(
            "The targets cannot all be met: one is missed by %.1f%% of the budget.",
            100 * relative_gap,
        )
    return Mixture(
        margins,
        raked_cells.selectExpr(*axes, "exp(least(log_rate, 0)) AS probability"),
        relative_gap,
    )


def draw_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add the sampling ``probability`` and a ``drawn`` flag to each row, replacing any columns with those names.

    The random value depends only on ``doc_id`` and ``seed``, so task retries are deterministic. Rows with the same
    id, or with null ids, share the same value. Rows whose cell is missing from the mixture are never sampled.
    Documents are sampled whole, regardless of length.
    """
    categories = _category_columns(mixture.margins)
    keyed_docs = docs.select(
        struct("*").alias("row"),
        *[category.alias(axis) for axis, category in categories.items()],
    )
    probability = coalesce("probability", lit(0.0))
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id"), 11) / 2.0**53
    row = (
        F.col("row")
        .withField("probability", probability)
        .withField("drawn", uniform_hash < probability)
    )
    return (
        lookup_join(keyed_docs, mixture.cells, list(categories), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _category_columns(margins: Sequence[Margin]) -> dict[str, Column]:
    string_cols = [F.col(margin.column).cast("string") for margin in margins]
    return {f"axis{i}": coalesce(col, lit("")) for i, col in enumerate(string_cols)}


def _compute_targets(
    cells: DataFrame, axis: str, margin: Margin, budget: float
) -> DataFrame:
    """Allocate the budget by weight, capping each category at its available tokens and redistributing the excess."""
    supply = F.col("supply")
    category_totals = materialize_as_table(
        cells.groupBy(axis).agg(F.sum(supply).alias("supply"))
    )
    weight = margin.weight(F.col(axis), supply)
    tokens_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = weight * tokens_per_weight >= supply
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, supply).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_tokens, uncapped_weight = category_totals.agg(
            *agg_exprs
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return category_totals.select(
                axis, least(supply, weight * tokens_per_weight).alias(f"{axis}_target")
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def _rake_in_memory(
    cells: DataFrame, axes: list[str], allowed_gap: float
) -> tuple[DataFrame, float]:
    """Rake on the driver. Return the cells with ``log_rate`` and the largest token gap seen in the last iteration."""
    table = cells.toArrow().sort_by([(axis, "ascending") for axis in axes])
    supply = table["supply"].to_numpy()
    log_rates = np.zeros(len(table))
    codes_by_axis = {axis: distinct(table[axis].to_numpy())[1] for axis in axes}
    for _ in range(_MAX_SWEEPS):
        max_gap = 0.0
        for axis, codes in codes_by_axis.items():
            expected_tokens = np.bincount(
                codes, supply * np.exp(np.minimum(log_rates, 0))
            )[codes]
            target = table[f"{axis}_target"].to_numpy()
            log_rates += np.log(target / expected_tokens)
            max_gap = max(max_gap, np.abs(target - expected_tokens).max(initial=0))
        if max_gap <= allowed_gap:
            break
    return cells.sparkSession.createDataFrame(
        table.append_column("log_rate", [log_rates])
    ), float(max_gap)


def _rake_by_joins(
    cells: DataFrame, axes: list[str], allowed_gap: float
) -> tuple[DataFrame, float]:
    """Distributed version of ``_rake_in_memory``, with one aggregation and one join per margin in each iteration."""
    cells = cells.withColumn("log_rate", lit(0.0))
    for _ in range(_MAX_SWEEPS):
        max_gap = 0.0
        for axis in axes:
            expected_tokens = expr("sum(supply * exp(least(log_rate, 0)))")
            target = F.max(f"{axis}_target")
            agg_exprs = ln(target / expected_tokens).alias("step"), F.abs(
                target - expected_tokens
            ).alias("gap")
            adjustments = measure(cells.groupBy(axis).agg(*agg_exprs))
            updated_cells = lookup_join(cells, adjustments, [axis]).withColumn(
                "log_rate", F.col("log_rate") + F.col("step")
            )
            prev_cells = cells
            cells = materialize_as_table(updated_cells.drop("step", "gap"))
            release(prev_cells)
            max_gap = max(max_gap, adjustments.frame.agg(F.max("gap")).first()[0])
        if max_gap <= allowed_gap:
            break
    return cells, max_gap
