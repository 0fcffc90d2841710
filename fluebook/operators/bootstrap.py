"""Deterministic Poisson bootstrap that computes many resamples of a table in one pass.

A row's weight in each resample is derived from a hash of its key, so tasks compute weights locally and shuffle only
partial sums. Values are summed as fixed-point integers, so the result is bit-identical for any row order.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, xxhash64

from fluebook.functions.columns import aliased_columns

# Each value is split into 24-bit digits covering 2^-48 to 2^72. Their sums fit in 64 bits for 500 billion rows.
_RADIX = 2.0**24
_DIGIT_POSITIONS = range(-2, 3)

# Cumulative probability of each weight under Poisson(1). Larger weights have a probability below 10^-13.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(weight) for weight in range(16))
)


def compute_bootstrap_sums(
    df: DataFrame, key: str, by: str, value_cols: Sequence[str], n_draws: int, seed: int
) -> DataFrame:
    """Return the row count ``n`` and each value column's sum per ``draw`` and group, with totals under a null group.

    Draw 0 is the original sample. In draws 1 to ``n_draws``, each row has a Poisson(1) weight that is independent
    for each ``key``. Values must be finite and smaller than 2^72, and groups must not be null.
    """
    digits = {
        f"{value_col}_{i}": f"bigint({value_col} / {_RADIX**exponent}D % {_RADIX}D)"
        for value_col in value_cols
        for i, exponent in enumerate(_DIGIT_POSITIONS)
    }
    weight_cases = " ".join(
        f"WHEN lot < {int(cum_prob * 2**63)}L THEN {weight}"
        for weight, cum_prob in enumerate(_POISSON_CDF)
    )
    sums = {"n": "sum(weight)", **{digit: f"sum(weight * {digit})" for digit in digits}}
    per_group = (
        df.select(
            by,
            xxhash64(lit(seed).cast("long"), key).alias("row"),
            *aliased_columns(digits),
        )
        .withColumn("draw", explode(sequence(lit(0), lit(n_draws))))
        .withColumn("lot", expr("shiftrightunsigned(xxhash64(row, draw), 1)"))
        .withColumn(
            "weight",
            expr(
                f"CASE WHEN draw = 0 THEN 1 {weight_cases} ELSE {len(_POISSON_CDF)} END"
            ),
        )
        .groupBy(by, "draw")
        .agg(*aliased_columns(sums))
    )
    with_totals = per_group.groupingSets([[by, "draw"], ["draw"]], by, "draw").agg(
        *[F.sum(s).alias(s) for s in sums]
    )
    recombined = {
        c: " + ".join(
            f"{c}_{i} * {_RADIX**exponent}D"
            for i, exponent in enumerate(_DIGIT_POSITIONS)
        )
        for c in value_cols
    }
    return with_totals.select(by, "draw", "n", *aliased_columns(recombined))
