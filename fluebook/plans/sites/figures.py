"""Shared aggregations over site profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc_nulls_last, expr, lit

from fluebook.functions.columns import ColumnOrName, as_column
from fluebook.functions.numbers import to_megatonnes, percent_change
from fluebook.operators.joins import lookup_join
from fluebook.operators.ranking import with_sort_position
from fluebook.plans.sites.profile import TONNES

IS_EMITTER = f"{TONNES} > 0"

# Minimum emissions for a site to appear on a zoomed-out map. Aggregates always include every site.
MIN_DISPLAY_TONNES = 100_000


def filter_emitters(sites: DataFrame) -> DataFrame:
    """Return the sites with positive tonnes in the current year, including closed sites."""
    return sites.filter(IS_EMITTER)


def total(amount: ColumnOrName) -> Column:
    """Sum ``amount``, returning zero instead of null when there are no values."""
    return coalesce(F.sum(amount), lit(0))


def total_mt(tonnes: ColumnOrName, places: int = 1) -> Column:
    """Sum ``tonnes`` as rounded megatonnes, returning null when there are no values.

    Values are cast to double so that an extreme outlier cannot overflow the sum.
    """
    return to_megatonnes(F.sum(as_column(tonnes).cast("double")), places)


def n_emitting() -> Column:
    """Count the sites with positive tonnes in the current year."""
    return expr(f"count_if({IS_EMITTER})")


def order_by_tonnes_desc(tonnes_col: str = TONNES) -> list[Column]:
    """Return the sort order for all site rankings. Ties are broken by ascending id to keep ranks deterministic."""
    return [desc_nulls_last(tonnes_col), asc("installation_id")]


def largest_site() -> Column:
    """Return the id of the largest emitter, or null if there are no emitters."""
    return expr(f"min(struct(-{TONNES}, installation_id)) FILTER (WHERE {IS_EMITTER})")[
        "installation_id"
    ]


def with_leader_key(sites: DataFrame) -> DataFrame:
    """Materialize the emitters with ``leader``, a numeric sort key that is lowest for the largest emitter.

    Unlike :func:`largest_site`, taking its minimum does not require a sort-based aggregation.
    """
    return with_sort_position(filter_emitters(sites), order_by_tonnes_desc(), "leader")


def resolve_leader_id(df: DataFrame, sites: DataFrame, output_col: str) -> DataFrame:
    """Replace the ``leader`` key in ``df`` with the matching site id, named ``output_col``."""
    id_lookup = sites.filter("leader IS NOT NULL").selectExpr(
        "leader", f"installation_id AS {output_col}"
    )
    return lookup_join(df, id_lookup, ["leader"], "left").select(
        df.withColumnRenamed("leader", output_col).columns
    )


def like_for_like_sums() -> tuple[Column, Column]:
    """Return the sums of current and baseline tonnes over only the sites that have both."""
    comparable_filter = "FILTER (WHERE change IS NOT NULL)"
    return expr(f"sum(double({TONNES})) {comparable_filter}"), expr(
        f"sum(baseline) {comparable_filter}"
    )


def like_for_like_change() -> Column:
    """Return the percent change from the baseline, excluding the effect of site openings and exits."""
    return percent_change(*like_for_like_sums())
