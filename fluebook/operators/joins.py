"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fluebook.operators.lineage import MaterializedTable, materialize, measure

BROADCAST_BYTES_SETTING = "spark.fluebook.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.fluebook.rowsPerLane"
ROWS_PER_TASK_SETTING = "spark.fluebook.rowsPerTask"

_BROADCAST_BYTES = 64 * 1024 * 1024
_ROWS_PER_SALT = 200_000
_ROWS_PER_TASK = 400_000

# Hot-key detection samples about this many rows per salt bucket. The join itself still uses all rows.
_SAMPLES_PER_SALT = 200

# Caps the broadcast list of hot keys. A key that misses the list is joined unsalted, and
# holds less than 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 100_000

# Blocked Bloom filter: a key sets one bit in each word of one block. The false positive rate is under 1%
# at the target load; above the maximum load, most non-matching keys pass the filter.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * (_WORDS_PER_BLOCK + 2)
_KEYS_PER_BLOCK, _MAX_KEYS_PER_BLOCK = 48, 160


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` table that has few rows per key.

    The lookup table is materialized, and broadcast if it is small enough. Otherwise hot keys are
    salted and both sides are shuffled into enough partitions that each task sorts a bounded
    number of rows. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if not isinstance(lookup, MaterializedTable):
        lookup = measure(lookup)
    if lookup.n_bytes <= _get_int_setting(
        rows, BROADCAST_BYTES_SETTING, _BROADCAST_BYTES
    ):
        return rows.join(broadcast(lookup.frame), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how)


def anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``excluded_keys`` on all of the latter's columns. ``rows`` may be scanned several times.

    A key set too large to broadcast is broadcast as a Bloom filter instead, at under two bytes per key. Rows
    that the filter rules out skip the shuffle, and only possible matches are shuffled for the exact anti-join.
    """
    keys = excluded_keys.columns
    excluded = measure(excluded_keys)
    broadcast_threshold = _get_int_setting(
        rows, BROADCAST_BYTES_SETTING, _BROADCAST_BYTES
    )
    n_blocks = min(
        math.ceil(excluded.n_rows / _KEYS_PER_BLOCK),
        broadcast_threshold // _BLOCK_BYTES,
    )
    if (
        excluded.n_bytes <= broadcast_threshold
        or excluded.n_rows > n_blocks * _MAX_KEYS_PER_BLOCK
    ):
        return lookup_join(rows, excluded, keys, "left_anti")

    key_hash = _key_hash(rows, keys).alias("_hash")
    block = pmod(xxhash64("_hash"), n_blocks)
    bit_masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    words = [expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()]
    # Repartition by block before aggregating, or every task would shuffle a copy of nearly the whole filter.
    bloom_filter = materialize(
        excluded.frame.select(key_hash)
        .repartition(block)
        .groupBy(block.alias("_block"))
        .agg(*words)
    )

    probed = rows.select("*", key_hash).join(
        broadcast(bloom_filter), block == col("_block"), "left"
    )
    may_match = expr(
        " AND ".join(
            f"(nvl({word}, 0) & {mask}) != 0" for word, mask in bit_masks.items()
        )
    )
    candidates, unmatched = (
        probed.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    )
    return lookup_join(candidates, excluded, keys, "left_anti").unionByName(unmatched)


def splittable_join(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``totals`` just aggregated by the same keys, without materializing either.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A plain
    join would run in the aggregation's stage instead; a redundant extra join key forces the totals to shuffle.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        totals.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined.drop("_hash")


def has_hot_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether any key has more rows than a single join task should process."""
    rows_per_salt = _get_int_setting(rows, ROWS_PER_SALT_SETTING, _ROWS_PER_SALT)
    return (
        _find_hot_keys(
            rows.select(_key_hash(rows, keys).alias("_key")), rows_per_salt
        ).n_rows
        > 1
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result replaces several full outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(rows: MaterializedTable, rows_per_task: int, *keys: str) -> DataFrame:
    """Repartition rows by key before a join with high fan-out.

    Spark sizes tasks by their input, so a small table with a huge join output would otherwise run in one task.
    """
    return rows.frame.repartition(compute_task_count(rows, rows_per_task), *keys)


def compute_task_count(rows: MaterializedTable, rows_per_task: int) -> int:
    """Return a task count that uses every core and limits each task to roughly ``rows_per_task`` rows."""
    return max(
        rows.frame.sparkSession.sparkContext.defaultParallelism,
        rows.n_rows // rows_per_task,
    )


def _get_int_setting(rows: DataFrame, name: str, default: int) -> int:
    return int(rows.sparkSession.conf.get(name, str(default)))


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their types in ``rows``."""
    return xxhash64(*[col(key).cast(rows.schema[key].dataType) for key in keys])


def _salted_join(
    rows: DataFrame, lookup: MaterializedTable, keys: list[str], how: str
) -> DataFrame:
    # Hot keys are tracked by hash, so that the broadcast list stays small even for wide keys.
    key_hash = _key_hash(rows, keys)
    rows_per_salt = _get_int_setting(rows, ROWS_PER_SALT_SETTING, _ROWS_PER_SALT)
    hot_keys = _find_hot_keys(rows.select(key_hash.alias("_key")), rows_per_salt)
    total_salts = (
        hot_keys.frame.filter("_key IS NULL").first()["_lanes"]
        if hot_keys.n_rows
        else 1
    )
    n_rows = total_salts * rows_per_salt + lookup.n_rows
    if hot_keys.n_rows <= 1:
        return _sort_merge_join(rows, lookup.frame, keys, how, n_rows)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(broadcast(hot_keys.frame), key_hash == col("_key"), "left")
        return joined.withColumn("_lane", salt).drop("_key", "_lanes")

    n_salts = coalesce("_lanes", lit(1))
    # The partition ID spreads exact duplicates across salts, and is stable across task retries.
    salted_rows = with_salt(
        rows, pmod(xxhash64(spark_partition_id(), *rows.columns), n_salts)
    )
    replicated_lookup = with_salt(lookup.frame, explode(sequence(lit(0), n_salts - 1)))
    return _sort_merge_join(
        salted_rows, replicated_lookup, [*keys, "_lane"], how, n_rows
    ).drop("_lane")


def _sort_merge_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, n_rows: int
) -> DataFrame:
    """Sort-merge join with tasks sized by row count, as Spark's compressed sizes understate sort memory for narrow rows."""
    spark = rows.sparkSession
    n_tasks = n_rows // _get_int_setting(rows, ROWS_PER_TASK_SETTING, _ROWS_PER_TASK)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks > min(n_partitions, spark.sparkContext.defaultParallelism):
        rows, lookup = (
            side.repartition(max(n_tasks, n_partitions), *keys)
            for side in (rows, lookup)
        )
    return rows.join(lookup.hint("merge"), keys, how)


def _find_hot_keys(keys: DataFrame, rows_per_salt: int) -> MaterializedTable:
    """Find keys that need several salt buckets (``_lanes``), plus a null-key row for the overall total if it does too.

    A sampled estimate is sufficient, as salting affects only the load balance of the join.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    n_salts = ceil(count("*") / (fraction * rows_per_salt))
    salt_counts = (
        keys.sample(fraction, seed=0).rollup("_key").agg(n_salts.alias("_lanes"))
    )
    return measure(
        salt_counts.filter("_lanes > 1").orderBy(desc("_lanes")).limit(_MAX_HOT_KEYS)
    )
