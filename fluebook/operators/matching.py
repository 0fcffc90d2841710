"""First-in, first-out (FIFO) matching of supply to demand within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from fluebook.functions.columns import ColumnOrName
from fluebook.operators.joins import union_by_name
from fluebook.operators.ranking import forward_fill, with_row_number, with_running_total


def match_amounts_fifo(
    df: DataFrame, by: str, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Allocate each group's positive ``amount`` values (supply) to its negative ones (demand), sorted by ``order_by``.

    Returns the group, the ``key`` of the supply row (``giver``) and of the demand row (``taker``), and the positive
    ``amount`` allocated. Surplus supply has a null taker, and unmet demand a null giver. The result has at most as
    many rows as the input, which is read twice. Keys must not be null.

    Running totals turn each side's amounts into consecutive intervals. An overlap begins at the later of two starts,
    so one sorted pass over all starts finds every match. Sorts and sums use ranges, so a large group spans many tasks.
    """
    # Append a balancing row with a null key to each group, so that remainders need no special handling.
    balanced = union_by_name(
        [df, df.groupBy(by).agg((-F.sum("amount")).alias("amount"))]
    ).filter("amount != 0")
    flagged = balanced.withColumn("gives", col("amount") > 0)
    numbered = with_row_number(flagged, [by, "gives", isnull(key), *order_by], "turn")
    interval = struct(col(key).alias("key"), "end")
    intervals = with_running_total(
        numbered, F.abs("amount"), "end", "turn", by=[by, "gives"]
    ).select(
        by,
        "gives",
        (col("end") - F.abs("amount")).alias("start"),
        when(col("gives"), interval).alias("giving"),
        when(~col("gives"), interval).alias("taking"),
    )
    filled = forward_fill(intervals, [by], ["start", "gives"], "giving", "taking")
    return filled.filter("giving.end > start AND taking.end > start").selectExpr(
        by,
        "giving.key AS giver",
        "taking.key AS taker",
        "least(giving.end, taking.end) - start AS amount",
    )
