"""Streaming ingestion of filings: validation, the latest filing per report, and daily monitoring metrics."""

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from fluebook.functions.columns import aliased_columns
from fluebook.functions.numbers import null_if_unreported
from fluebook.functions.times import to_microseconds, utc_date, floor_div_duration
from fluebook.operators.joins import lookup_join
from fluebook.operators.ranking import latest_per_key
from fluebook.plans.updates.feeds import (
    ACCEPTED,
    FILING_ORDER,
    filing_validation_status,
    filter_valid_filings,
)
from fluebook.sources.inputs import read_input
from fluebook.sources.schemas import (
    AMOUNT_COLUMNS,
    INSTALLATION_KEY,
    REPORT_KEY,
    SCHEMAS,
    extend_schema,
)
from fluebook.sources.tables import AppendOnlyTable, KeyedTable, digest
from fluebook.streaming.jobs import FILINGS, StreamJob, each_batch
from fluebook.streaming.lookups import StateLookup

LATENESS_THRESHOLD = timedelta(hours=24)


class FilingValidator(StreamJob):
    """Deduplicates filings and routes each one, with its validation status, to ``accepted`` or ``quarantine``."""

    @cached_property
    def accepted(self) -> AppendOnlyTable:
        """The filings that passed validation."""
        return self._table("accepted")

    @cached_property
    def quarantine(self) -> AppendOnlyTable:
        """The filings that failed validation."""
        return self._table("quarantine")

    def writer(self) -> DataStreamWriter:
        keys = read_input(self.spark, self.data_dir, "installations").select(
            INSTALLATION_KEY
        )
        # Each version of the register is loaded into the state store once, with the version as part of the key.
        register_version = digest(keys)
        keys, filings = (
            df.withColumn("edition", lit(register_version))
            for df in (keys, self.read(FILINGS))
        )
        register_lookup = StateLookup(
            self.spark, f"{self.folder}/register", keys.schema.toDDL(), keys.columns
        )
        register_lookup.table.append(keys.distinct(), register_version)

        def write_batch(
            batch_df: DataFrame, registered_df: DataFrame, batch_name: str
        ) -> None:
            known_keys = registered_df.select(
                *INSTALLATION_KEY, lit(True).alias("known")
            )
            flagged = lookup_join(
                batch_df, known_keys, INSTALLATION_KEY, "left"
            ).fillna({"known": False})
            self.accepted.append(flagged.filter(col("verdict") == ACCEPTED), batch_name)
            self.quarantine.append(
                flagged.filter(col("verdict") != ACCEPTED), batch_name
            )

        validated = filings.dropDuplicates(["filing_id"]).withColumn(
            "verdict", filing_validation_status()
        )
        return register_lookup.each_batch(validated, filings, write_batch)

    def result(self) -> DataFrame:
        return (
            self.accepted.read()
            .union(self.quarantine.read())
            .select("filing_id", *REPORT_KEY, "verdict", "known")
        )

    def _table(self, name: str) -> AppendOnlyTable:
        schema = extend_schema(SCHEMAS[FILINGS], "verdict string, known boolean")
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)


class CurrentReports(StreamJob):
    """Upserts the latest valid filing per installation and year; a withdrawal deletes the row."""

    @cached_property
    def table(self) -> KeyedTable:
        """The current reports."""
        schema = """registry_code string, installation_identifier bigint, period_year int, filing_id bigint,
            verified_emissions bigint, allocation bigint, excluded boolean, n_filings bigint"""
        return KeyedTable(self.spark, f"{self.folder}/reports", schema, REPORT_KEY)

    def writer(self) -> DataStreamWriter:
        filings = (
            filter_valid_filings(self.read(FILINGS))
            .dropDuplicates(["filing_id"])
            .drop("received_at")
        )
        latest = latest_per_key(
            filings, REPORT_KEY, FILING_ORDER, count("*").alias("n_filings")
        )
        cleaned = latest.withColumns(
            {column: null_if_unreported(column) for column in AMOUNT_COLUMNS}
        )
        return each_batch(
            cleaned, "update", partial(self.table.upsert, deleted=col("withdrawn"))
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DailyFilings(StreamJob):
    """Maintains metrics per registry and UTC filing date. A late filing updates the date on which it was filed."""

    @cached_property
    def table(self) -> KeyedTable:
        """The daily metrics."""
        schema = """registry_code string, filed_on date, n_filings bigint, n_installations bigint,
            n_withdrawn bigint, n_late bigint, max_delay_s bigint"""
        return KeyedTable(
            self.spark, f"{self.folder}/days", schema, ["registry_code", "filed_on"]
        )

    def writer(self) -> DataStreamWriter:
        delay = unix_micros("received_at") - unix_micros("filed_at")
        filings = self.read(FILINGS).withColumns(
            {"filed_on": utc_date("filed_at"), "delay": delay}
        )
        # Streaming aggregations do not support distinct counts. Instead, unpivot each row into one row for
        # its filing ID and one for its installation ID, then deduplicate both kinds before counting.
        unpivot_expr = "stack(2, true, filing_id, false, installation_identifier) AS (is_filing, id)"
        metrics = {
            "n_filings": "count_if(is_filing)",
            "n_installations": "count_if(NOT is_filing)",
            "n_withdrawn": "count_if(is_filing AND withdrawn)",
            "n_late": f"count_if(is_filing AND delay > {to_microseconds(LATENESS_THRESHOLD)})",
            "max_delay_s": F.max(
                floor_div_duration(col("delay"), timedelta(seconds=1))
            ),
        }
        # Deduplicate on a salted key first, so that a hot installation's rows do not all land in one task.
        salt_expr = f"pmod(xxhash64(filing_id), {self.lanes()}) AS lane"
        dedup_key = ["registry_code", "filed_on", "is_filing", "id"]
        daily_metrics = (
            filings.selectExpr("*", unpivot_expr, salt_expr)
            .dropDuplicates([*dedup_key, "lane"])
            .dropDuplicates(dedup_key)
            .groupBy("registry_code", "filed_on")
            .agg(*aliased_columns(metrics))
        )
        return each_batch(daily_metrics, "update", self.table.upsert)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_screen_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored filings through validation and return one row per filing with its validation status."""
    return FilingValidator(spark, data_dir, out_dir).replay()


def stream_current_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored filings into a table of the latest report per installation and year."""
    return CurrentReports(spark, data_dir, out_dir).replay()


def stream_daily_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored filings into daily metrics per registry, including withdrawals and late arrivals."""
    return DailyFilings(spark, data_dir, out_dir).replay()
