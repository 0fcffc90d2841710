"""Point-in-time history: SCD Type 2 versions of register entries, and totals as of each month end."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, struct, trunc, when

from fluebook.functions.columns import is_distinct_from, aliased_columns
from fluebook.functions.numbers import null_if_unreported
from fluebook.functions.times import utc_date
from fluebook.operators.joins import lookup_join, splittable_join
from fluebook.operators.lineage import resolve_output_dir
from fluebook.operators.ranking import with_row_number, with_previous_row
from fluebook.plans.sites.figures import total
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.plans.updates.feeds import (
    FILING_ORDER,
    NOT_WITHDRAWN,
    UPDATE_ORDER,
    filter_valid_filings,
)
from fluebook.scheme import YEAR
from fluebook.sources.inputs import input_fingerprint, read_input, read_inputs
from fluebook.sources.schemas import INSTALLATION_KEY
from fluebook.sources.tables import AppendOnlyTable, KeyedTable

TRACKED_COLUMNS = [
    "account_holder_name",
    "activity_type_code",
    "permit_revocation_date",
    "removed",
]

# From the snapshot month to the end of the correction period.
RESTATEMENT_MONTHS = tuple(f"{YEAR + 1}-{month:02d}" for month in range(5, 12))

_ENTRY_SCHEMA = """installation_id string, update_id bigint, account_holder_name string, activity_type_code string,
    permit_revocation_date string, removed boolean"""
_VERSION_COLUMNS = [
    "installation_id",
    "version",
    "update_id",
    "valid_from",
    "valid_to",
    *TRACKED_COLUMNS,
]


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from each installation's states, skipping states that change no tracked column.

    The snapshot state has a null timestamp and sorts first. No step needs all of an installation's states in one task.
    """
    with_previous = with_previous_row(
        states, ["installation_id"], UPDATE_ORDER, TRACKED_COLUMNS
    )
    changes = with_previous.filter(
        is_distinct_from(struct(*TRACKED_COLUMNS), "previous")
    ).drop("previous")
    versions = with_row_number(changes, UPDATE_ORDER, "version", by=["installation_id"])
    end_times = versions.selectExpr(
        "installation_id", "version - 1 AS version", "changed_at AS valid_to"
    )
    return versions.join(end_times, ["installation_id", "version"], "left").selectExpr(
        "installation_id",
        "int(version) AS version",
        "update_id",
        "changed_at AS valid_from",
        "valid_to",
        *TRACKED_COLUMNS,
    )


class StoredHistory:
    """The SCD Type 2 history table for the register.

    Every update is also logged, including no-op updates, because one can start a new
    version when a late-arriving update is inserted before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        version_schema = (
            f"{_ENTRY_SCHEMA}, version int, valid_from timestamp, valid_to timestamp"
        )
        self._versions = KeyedTable(
            spark, f"{path}/versions", version_schema, ["installation_id", "version"]
        )
        self._updates = AppendOnlyTable(
            spark, f"{path}/updates", f"{_ENTRY_SCHEMA}, changed_at timestamp"
        )

    def start_from(
        self, register: DataFrame, snapshot_fingerprint: str | None = None
    ) -> None:
        """Create version 1 of every snapshot entry, or verify that the history was initialized from this snapshot."""
        self._versions.start_from(
            register.withColumns({"version": lit(1), "removed": lit(False)}),
            snapshot_fingerprint,
        )

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        """Rebuild the versions of the installations in a batch. Adding a state never reduces the version count."""
        if self._versions.has(batch_id):
            return
        self._updates.append(
            updates.withColumn("removed", expr("removed IS TRUE")), batch_id
        )
        update_log = self._updates.read()
        initial_states = (
            self._versions.snapshot()
            .withColumnRenamed("valid_from", "changed_at")
            .select(update_log.columns)
        )
        affected_ids = updates.select("installation_id").distinct()
        states = lookup_join(
            initial_states.union(update_log),
            affected_ids,
            ["installation_id"],
            "left_semi",
        ).distinct()
        self._versions.upsert(build_scd2_versions(states), batch_id)

    def read(self) -> DataFrame:
        """Return all versions of all installations."""
        return self._versions.read().select(_VERSION_COLUMNS)


def compute_monthly_restatements(
    sites: DataFrame, filings: DataFrame, months: Sequence[str] = RESTATEMENT_MONTHS
) -> DataFrame:
    """Compute each country's current-year total, including the filings received by the end of each UTC month."""
    filed_tonnes = when(expr(NOT_WITHDRAWN), null_if_unreported("verified_emissions"))
    latest_filing_by_month = (
        filter_valid_filings(filings.filter(col("period_year") == YEAR))
        .withColumn("received", trunc(utc_date("received_at"), "month"))
        .withColumn("filing", struct(*FILING_ORDER, filed_tonnes.alias("tonnes")))
        .groupBy(INSTALLATION_KEY)
        .agg(
            *aliased_columns(
                {
                    month: f"max(filing) FILTER (WHERE received <= DATE '{month}-01')"
                    for month in months
                }
            )
        )
    )
    monthly_tonnes = aliased_columns(
        {
            month: f"if(`{month}` IS NULL, published, `{month}`.tonnes)"
            for month in months
        }
    )
    aggregations = {
        TONNES: total("value"),
        "n_emitting": "count_if(value > 0)",
        "n_restated": count_if(is_distinct_from("value", "published")),
        "delta_t": total("value") - total("published"),
    }
    return (
        splittable_join(
            sites.withColumnRenamed(TONNES, "published"),
            latest_filing_by_month,
            INSTALLATION_KEY,
            "left",
        )
        .unpivot(["country", "published"], monthly_tonnes, "month", "value")
        .groupBy("country", "month")
        .agg(*aliased_columns(aggregations))
    )


def register_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each installation's operator, activity and permit status.

    Use the same ``out_dir`` for each delivery; late-arriving updates are merged into the stored history in order.
    """
    register, updates = read_inputs(
        spark, data_dir, "installations", "register_updates"
    )
    history = StoredHistory(spark, resolve_output_dir(spark, out_dir))
    history.start_from(register, input_fingerprint(spark, data_dir, "installations"))
    history.apply(updates, input_fingerprint(spark, data_dir, "register_updates"))
    return history.read()


def restated_totals(
    spark: SparkSession, data_dir: str, months: Sequence[str] = RESTATEMENT_MONTHS
) -> DataFrame:
    """Return each country's total as of each month end, reflecting the corrections received by then."""
    filings = read_input(spark, data_dir, "report_filings")
    return compute_monthly_restatements(
        load_sites(spark, data_dir, [YEAR]), filings, months
    )
