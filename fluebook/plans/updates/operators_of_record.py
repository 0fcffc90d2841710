"""Point-in-time lookup of an installation's operator and permit status as of each filing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fluebook.operators.joins import union_by_name
from fluebook.operators.ranking import forward_fill
from fluebook.plans.updates.feeds import filter_valid_filings
from fluebook.sources.inputs import read_inputs
from fluebook.sources.schemas import INSTALLATION_KEY, REPORT_KEY

_ENTRY_STRUCT_SQL = """struct(installation_id, update_id, account_holder_name AS holder, CASE
    WHEN removed THEN 'removed' WHEN permit_revocation_date IS NOT NULL THEN 'revoked' ELSE 'active' END AS standing)"""


def attribute_filings(
    filings: DataFrame, updates: DataFrame, register: DataFrame
) -> DataFrame:
    """As-of join each distinct valid filing to the latest update at filing time, falling back to the snapshot entry.

    Entries and filings are unioned into one timeline and forward-filled. This avoids joining each filing to
    every update, and spreads the timeline of a skewed installation key across many tasks.
    """
    snapshot = register.selectExpr("*", "bigint(null) AS update_id", "false AS removed")
    timeline = union_by_name(
        [
            snapshot.groupBy(INSTALLATION_KEY).agg(
                expr(f"min({_ENTRY_STRUCT_SQL}) AS entry")
            ),
            updates.selectExpr(
                *INSTALLATION_KEY,
                "changed_at AS moment",
                "update_id",
                f"{_ENTRY_STRUCT_SQL} AS entry",
            ).distinct(),
            filter_valid_filings(filings)
            .selectExpr(*REPORT_KEY, "filed_at AS moment", "filing_id")
            .distinct(),
        ]
    )
    # Nulls sort first, so the snapshot precedes all events and an update precedes filings with the same timestamp.
    filled = forward_fill(
        timeline, INSTALLATION_KEY, ["moment", "filing_id", "update_id"], "entry"
    )
    attributed = filled.filter("filing_id IS NOT NULL").select(
        "filing_id", *REPORT_KEY, "entry.*"
    )
    return attributed.fillna({"standing": "unknown"})


def filings_by_operator_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every filing to the operator and permit status in the register at filing time."""
    return attribute_filings(
        *read_inputs(
            spark, data_dir, "report_filings", "register_updates", "installations"
        )
    )
