"""Match surplus free allowances to shortfalls among sites of the same operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from fluebook.functions.labels import first_match
from fluebook.operators.lineage import materialize
from fluebook.operators.matching import match_amounts_fifo
from fluebook.plans.sites.figures import filter_emitters
from fluebook.plans.sites.profile import ALLOCATION, TONNES, load_sites
from fluebook.scheme import YEAR


def match_surplus_to_shortfalls(sites: DataFrame) -> DataFrame:
    """Match surpluses to shortfalls among each named operator's emitters, largest amounts first.

    Each row is ``covered`` (matched), ``spare`` (unmatched surplus) or ``uncovered`` (unmatched shortfall). A site's
    rows sum to the difference between its allocation and its emissions. The transfers are hypothetical.
    """
    balance_expr = f"coalesce({ALLOCATION}, 0) - {TONNES} AS amount"
    balances = (
        filter_emitters(sites)
        .selectExpr("account_holder AS holder", "installation_id", balance_expr)
        .dropna()
    )
    match_order = [F.abs("amount").desc(), "installation_id"]
    return match_amounts_fifo(
        materialize(balances), "holder", "installation_id", match_order
    ).select(
        "holder",
        first_match(
            {"spare": isnull("taker"), "uncovered": isnull("giver")}, "covered"
        ).alias("kind"),
        coalesce("giver", lit("")).alias("from_id"),
        coalesce("taker", lit("")).alias("to_id"),
        col("amount").alias("tonnes"),
    )


def operator_surplus_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each operator's surplus allowances to its shortfalls, and report any unmatched amounts."""
    return match_surplus_to_shortfalls(load_sites(spark, data_dir, [YEAR]))
