"""Optimal piecewise-constant segmentation (change point detection) of short series, by per-row dynamic programming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluebook.functions.columns import evaluate_once

# Segmentations whose cost is within this tolerance of the minimum are treated as tied.
COST_TOLERANCE = 1e-9


def with_segments(
    df: DataFrame, series: str, min_length: int, penalty: float
) -> DataFrame:
    """Add ``limits``: 0, the change points of the array column ``series``, and its length. Requires no shuffle.

    Segments have at least ``min_length`` values. The cost is the sum of squared deviations from the segment means,
    plus ``penalty`` per change point. Ties go to the fewest change points, then to the earliest one that differs.
    """
    if min_length < 1 or penalty < 0:
        raise ValueError(
            "A segment has at least one value, and the penalty cannot be negative."
        )
    n = f"size({series})"
    penalty_sql = f"{float(penalty)}D"
    first_value = f"get({series}, 0)"
    # The total sum of squares is the same for every segmentation, so the cost omits it.
    segment_cost = "(-pow(_sums[{1}] - _sums[{0}], 2) / ({1} - {0}))".format
    split_cost = f"({penalty_sql} + {segment_cost('{0}', 'cut')} + {{1}}[cut])".format

    # _costs[k][start] is the minimum cost of the suffix from start, with exactly k change points.
    base_costs = f"transform(sequence(0, {n}), start -> if(start < {n}, {segment_cost('start', n)}, 0D))"
    candidate_splits = (
        f"sequence({{0}} + {min_length}, {n} - {min_length} * {{1}})".format
    )
    next_costs = f"""transform(sequence(0, {n} - {min_length} * (size(known) + 1)), start -> array_min(
        transform({candidate_splits("start", "size(known)")}, cut -> {split_cost("start", "element_at(known, -1)")})))"""
    # Most series can skip the search, as their total squared deviation is below the penalty for one change point.
    total_sse = f"aggregate({series}, {segment_cost(0, n)}, (total, value) -> total + pow(value - {first_value}, 2))"
    max_splits = f"if({n} >= {2 * min_length} AND {total_sse} > {penalty_sql}, int({n} div {min_length}) - 1, 0)"

    # At each step, pick the earliest change point whose excess cost over the optimum fits the remaining tolerance.
    last_split = "element_at(walk.limits, -1)"
    next_split = f"""filter(
        transform({candidate_splits(last_split, "k")}, cut -> struct(
            array_append(walk.limits, cut) AS limits,
            walk.slack - ({split_cost(last_split, "_costs[k - 1]")} - _costs[k][{last_split}]) AS slack)),
        option -> option.slack >= 0)[0]"""
    column_exprs = {
        "_sums": f"aggregate({series}, array(0D), (sums, v) -> sums || array(element_at(sums, -1) + (v - {first_value})))",
        "_costs": f"aggregate(array_repeat(0, {max_splits}), array({base_costs}), (known, _) -> known || array({next_costs}))",
        "_dearest": f"array_min(transform(_costs, costs -> costs[0])) + {COST_TOLERANCE}",
        "_n_cuts": "int(array_position(transform(_costs, costs -> costs[0] <= _dearest), true)) - 1",
        "limits": f"""aggregate(
            transform(array_repeat(_n_cuts, _n_cuts), (k, done) -> k - done),
            struct(array(0) AS limits, _dearest - _costs[_n_cuts][0] AS slack),
            (walk, k) -> {next_split},
            walk -> array_append(walk.limits, {n}))""",
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, evaluate_once(F.expr(expr)))
    return df.drop(*list(column_exprs)[:-1])
