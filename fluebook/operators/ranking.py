"""Skew-resistant row numbers, running totals and lags over groups of any size.

A window function sends each group to a single task. These operators range-partition instead, which splits a large
group, or a long run of ties, across partitions, and then add an offset computed from the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sqrt,
    struct,
    when,
)

from fluebook.functions.columns import ColumnOrName
from fluebook.operators.lineage import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the bits above.
_ROW_BITS = 33

# Top-k candidates are merged in one task. For large k, the input is coalesced to cap them at about this many.
_MAX_TOP_K_CANDIDATES = 10_000_000


def with_sort_position(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Sort and materialise the rows, adding an id that increases with ``order_by`` but may have gaps."""
    return materialize(
        rows.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as the column ``name``.

    ``totals`` maps additional output columns to expressions that are summed over the row's whole group.
    Without ``by``, the result is already sorted by ``order_by`` and can be written without another sort.
    """
    totals = totals or {}
    sorted_df = with_sort_position(rows, [*by, *order_by], "_position").withColumn(
        "_slice", shiftright("_position", _ROW_BITS)
    )
    partition_stats = sorted_df.groupBy(*by, "_slice").agg(
        count("*").alias("_size"),
        F.min("_position").alias("_start"),
        *[F.sum(value).alias(total) for total, value in totals.items()],
    )
    # These windows see one row per partition of a group, so at most as many as there are shuffle partitions.
    group_window = Window.partitionBy(*by)
    offsets = partition_stats.select(
        *by,
        "_slice",
        (_sum_preceding("_size", by, "_slice") - col("_start") + 1).alias("_offset"),
        *[F.sum(total).over(group_window).alias(total) for total in totals],
    )
    joined = _null_safe_left_join(
        sorted_df, offsets if by else broadcast(offsets), [*by, "_slice"]
    )
    return joined.withColumn(name, col("_position") + col("_offset")).drop(
        "_slice", "_position", "_offset"
    )


def top_k_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    top_k = (
        rows.coalesce(_MAX_TOP_K_CANDIDATES // (k + 1) + 1).orderBy(*order_by).limit(k)
    )
    return top_k.withColumn(
        name, row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def with_running_total(
    numbered_df: DataFrame,
    value: Column,
    name: str,
    number: str,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add the running total of ``value`` within each group, ordered by the global row ``number``.

    ``total`` names an optional column for the sum over the whole group. ``numbered_df`` is read
    twice, which is cheap for the result of :func:`with_row_number`.
    """
    # Both the block size and the number of blocks grow only with the square root of the row count.
    blocks = numbered_df.withColumn("_block", floor(sqrt(number)))
    offsets = (
        blocks.groupBy(*by, "_block")
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_offset", _sum_preceding("_sum", by, "_block"))
    )
    if total:
        offsets = offsets.withColumn(total, F.sum("_sum").over(Window.partitionBy(*by)))
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(number)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = _null_safe_left_join(blocks, offsets.drop("_sum"), [*by, "_block"])
    return joined.withColumn(
        name, col("_offset") + F.sum(value).over(running_window)
    ).drop("_block", "_offset")


def with_previous_row(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the struct ``previous`` with ``columns`` from the preceding row in the group, or null for the first row."""
    numbered_df = with_row_number(rows, [*by, *order_by], "_number")
    lagged_df = numbered_df.select(
        *by, (col("_number") + 1).alias("_number"), struct(*columns).alias("previous")
    )
    return _null_safe_left_join(numbered_df, lagged_df, [*by, "_number"]).drop(
        "_number"
    )


def forward_fill(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Fill each null in ``columns`` with the last preceding non-null value in its group."""
    sorted_df = with_sort_position(rows, [*by, *order_by], "_position").withColumn(
        "_slice", shiftright("_position", _ROW_BITS)
    )
    carry_cols = {column: f"_handed_{column}" for column in columns}
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that spans a partition boundary carries values over, so this has at most one row per partition.
    carry_df = (
        sorted_df.groupBy(*by, "_slice")
        .agg(
            *[max_by(c, when(isnotnull(c), col("_position"))).alias(c) for c in columns]
        )
        .select(
            *by,
            "_slice",
            *[
                last(c, ignorenulls=True).over(preceding_window).alias(carry_cols[c])
                for c in columns
            ],
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in carry_cols.values()))
    )
    partition_window = Window.partitionBy(*by, "_slice").orderBy("_position")
    filled_cols = {
        c: coalesce(last(c, ignorenulls=True).over(partition_window), carry_cols[c])
        for c in columns
    }
    joined = _null_safe_left_join(sorted_df, broadcast(carry_df), [*by, "_slice"])
    return joined.withColumns(filled_cols).drop(
        "_slice", "_position", *carry_cols.values()
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with optional ``aggregates`` over all the key's rows.

    This is an aggregation, so hot keys are partially aggregated before the shuffle, and it works on streams.
    """
    value_cols = [column for column in rows.columns if column not in (*key, *order_by)]
    grouped = rows.groupBy(*key).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest"), *aggregates
    )
    return grouped.select("*", "_latest.*").drop("_latest")


def _sum_preceding(value: str, by: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys``, treating null join keys as equal."""
    aliases = {key: f"_twin_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )
