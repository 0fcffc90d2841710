"""Incrementally merge feed batches into the stored register and yearly report tables.

The first run in an ``out_dir`` loads the snapshot. Later runs apply only their own feed delivery,
and raise ``InputError`` if the snapshot's rows have changed since the initial load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fluebook.operators.concurrency import run_concurrently
from fluebook.operators.lineage import resolve_output_dir
from fluebook.plans.updates.feeds import (
    ACCEPTED,
    FILING_ORDER,
    UPDATE_ORDER,
    get_latest_filings,
    filing_validation_status,
    split_into_batches,
    get_latest_updates,
)
from fluebook.sources.inputs import input_fingerprint, read_inputs
from fluebook.sources.schemas import (
    REGISTER_COLUMNS,
    REPORT_KEY,
    SCHEMAS,
    YEARLY_COLUMNS,
    extend_schema,
)
from fluebook.sources.tables import KeyedTable


class StoredRegister:
    """The register table, maintained through upserts and deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, SCHEMAS["register_updates"], ["installation_id"], UPDATE_ORDER
        )

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        """Upsert a batch of updates, ignoring any that are older than the stored entry."""
        self.table.upsert(get_latest_updates(updates), batch_id, deleted=col("removed"))

    def read(self) -> DataFrame:
        """Return the current register entries."""
        return self.table.read().select(REGISTER_COLUMNS)


class StoredReports:
    """The yearly reports, partitioned by year, with a deduplicated quarantine table for invalid filings."""

    def __init__(self, spark: SparkSession, path: str):
        schema = SCHEMAS["report_filings"]
        self.table = KeyedTable(
            spark, f"{path}/reports", schema, REPORT_KEY, FILING_ORDER, ["period_year"]
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            extend_schema(schema, "verdict string"),
            ["filing_id"],
        )

    def apply(self, filings: DataFrame, batch_id: str) -> None:
        """Quarantine the invalid filings in a batch and merge the valid ones."""
        self.set_aside(filings, batch_id)
        self.merge(filings, batch_id)

    def set_aside(self, filings: DataFrame, batch_id: str) -> None:
        """Upsert invalid filings into the quarantine table."""
        invalid = filings.withColumn("verdict", filing_validation_status()).filter(
            col("verdict") != ACCEPTED
        )
        self.quarantine.upsert(invalid.distinct(), batch_id)

    def merge(self, filings: DataFrame, batch_id: str) -> None:
        """Replace all rows of each report with its latest valid filing, or delete them if it is withdrawn."""
        self.table.upsert(
            get_latest_filings(filings).hint("rebalance", "period_year"),
            batch_id,
            deleted=col("withdrawn"),
        )

    def read(self) -> DataFrame:
        """Return the current rows with their raw values; ``filing_id`` is null for snapshot rows."""
        return self.table.read().select(*YEARLY_COLUMNS, "filing_id")


def merge_register_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Store the register snapshot, merge the update feed into it, and return the result."""
    register, updates = read_inputs(
        spark, data_dir, "installations", "register_updates"
    )
    store = StoredRegister(spark, f"{resolve_output_dir(spark, out_dir)}/register")
    store.table.start_from(
        register, input_fingerprint(spark, data_dir, "installations")
    )
    delivery_id = input_fingerprint(spark, data_dir, "register_updates")
    for index, batch in enumerate(
        split_into_batches(updates, "changed_at", n_batches), start=1
    ):
        store.apply(batch, f"{delivery_id}-{index}-of-{n_batches}")
    return store.read()


def merge_report_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Store the yearly reports, merge late and corrected filings into them, and return the result."""
    yearly, filings = read_inputs(
        spark, data_dir, "installation_years", "report_filings"
    )
    store = StoredReports(spark, resolve_output_dir(spark, out_dir))
    store.table.start_from(
        yearly, input_fingerprint(spark, data_dir, "installation_years")
    )
    delivery_id = input_fingerprint(spark, data_dir, "report_filings")

    def merge_in_batches() -> None:
        for index, batch in enumerate(
            split_into_batches(filings, "received_at", n_batches), start=1
        ):
            store.merge(batch, f"{delivery_id}-{index}-of-{n_batches}")

    # Quarantining is order-independent, so the whole delivery is processed in a single scan.
    run_concurrently(
        spark, merge_in_batches, lambda: store.set_aside(filings, delivery_id)
    )
    return store.read()
