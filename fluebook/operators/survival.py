"""Life tables with delayed entry, right censoring and competing risks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, product

from fluebook.functions.columns import aliased_columns


def build_life_table(spells: DataFrame, by: str, outcomes: Sequence[str]) -> DataFrame:
    """Build a life table with one row per group and ``age`` at which any subject is at risk.

    A spell is at risk from ``first_age`` through ``last_age``, where it ends in one of the ``outcomes`` or is
    censored if its ``outcome`` is null. The result has the counts ``at_risk``, ``n_censored`` and ``n_<outcome>``,
    the Kaplan-Meier estimate ``survival`` and the Aalen-Johansen estimates ``p_<outcome>``. The estimates sum to 1.

    Spells are pre-aggregated by age before the shuffle, so windows process one row per age regardless of group size.
    """
    events = """inline(array(
        struct(first_age AS age, null AS ending), struct(last_age AS age, coalesce(outcome, 'censored') AS ending)))"""
    exit_counts = {
        f"n_{outcome}": count_if(col("ending") == outcome)
        for outcome in ("censored", *outcomes)
    }
    flow_counts = {
        "n_ended": "count(ending)",
        "net_entries": "count(*) - 2 * count(ending)",
    }
    age_window = Window.partitionBy(by).orderBy("age")
    conditional_survival = (col("at_risk") - col("n_ended") + col("n_censored")) / col(
        "at_risk"
    )
    previous_survival = lag("survival", default=1.0).over(age_window)
    cumulative_incidence = {
        f"p_{o}": F.sum(col(f"n_{o}") / col("at_risk") * col("before")).over(age_window)
        for o in outcomes
    }
    event_table = (
        spells.selectExpr(by, events)
        .groupBy(by, "age")
        .agg(*aliased_columns(exit_counts | flow_counts))
        .withColumns(
            {
                "n_left": F.sum("net_entries").over(age_window),
                "next_age": lead("age").over(age_window),
            }
        )
        .withColumn("at_risk", col("n_left") + col("n_ended"))
        .withColumn("survival", product(conditional_survival).over(age_window))
        .withColumn("before", previous_survival)
        .withColumns(cumulative_incidence)
    )
    # Forward-fill the ages between events, where the remaining subjects stay at risk and the estimates are constant.
    filled_table = event_table.selectExpr(
        "*", "explode(sequence(age, if(n_left > 0, next_age - 1, age))) AS reached"
    )
    return filled_table.selectExpr(
        by,
        "int(reached) AS age",
        "if(reached = age, at_risk, n_left) AS at_risk",
        *[
            f"if(reached = age, {count_col}, 0) AS {count_col}"
            for count_col in exit_counts
        ],
        "survival",
        *cumulative_incidence,
    )
