"""Streaming alerts for large revisions and for emissions filed after a permit revocation."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from fluebook.functions.columns import aliased_columns
from fluebook.functions.numbers import percent_change
from fluebook.functions.times import to_microseconds, floor_div_duration
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import MaterializedTable, materialize, measure
from fluebook.operators.ranking import with_previous_row
from fluebook.plans.updates.feeds import (
    FILING_ORDER,
    NOT_REMOVED,
    NOT_WITHDRAWN,
    filter_valid_filings,
)
from fluebook.sources.schemas import INSTALLATION_KEY, REPORT_KEY, as_schema
from fluebook.sources.tables import KeyedTable, SortedLog
from fluebook.streaming.jobs import FILINGS, UPDATES, StreamJob
from fluebook.streaming.lookups import StateLookup

ALERT_THRESHOLD_PERCENT = 10
POST_REVOCATION_WINDOW = timedelta(days=60)

_RECENT_FILINGS = 32
_HAS_EMISSIONS = f"verified_emissions > 0 AND {NOT_WITHDRAWN}"
_REPORT_KEY_SCHEMA = (
    "registry_code string, installation_identifier bigint, period_year int"
)
_FILING_SCHEMA = f"filing_id bigint, {_REPORT_KEY_SCHEMA}"
_PAIR_SCHEMA = "update_id bigint, filing_id bigint, installation_id string, period_year int, verified_emissions bigint"


class RevisionAlerts(StreamJob):
    """Maintains an alert for each filing that changes its report's previously filed emissions by 10% or more.

    A late filing that falls between two others creates, updates or retracts the alert of the next filing.
    Each report's recent filings are looked up in Spark's keyed state. The full filing log is read only for
    the few reports that receive a filing older than all of those held in state.
    """

    @cached_property
    def alerts(self) -> KeyedTable:
        """The table of active alerts, keyed by ``filing_id``."""
        schema = f"{_FILING_SCHEMA}, previous_filing_id bigint, previous_t bigint, filed_t bigint, change_pct double"
        return KeyedTable(self.spark, f"{self.folder}/alerts", schema, ["filing_id"])

    @cached_property
    def _seen(self) -> SortedLog:
        schema = f"{_FILING_SCHEMA}, filed_at timestamp, filed_t bigint"
        return SortedLog(
            self.spark, f"{self.folder}/filings", schema, REPORT_KEY, FILING_ORDER
        )

    @cached_property
    def _recent(self) -> StateLookup:
        schema = f"{_REPORT_KEY_SCHEMA}, recent array<struct<filed_at: timestamp, filing_id: bigint, filed_t: bigint>>"
        return StateLookup(self.spark, f"{self.folder}/recent", schema, REPORT_KEY)

    def writer(self) -> DataStreamWriter:
        filings_df = filter_valid_filings(self.read(FILINGS)).filter(_HAS_EMISSIONS)
        emissions_df = filings_df.selectExpr(
            *REPORT_KEY, *FILING_ORDER, "verified_emissions AS filed_t"
        )
        return self._recent.each_batch(
            emissions_df.dropDuplicates(["filing_id"]), emissions_df, self._store
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, batch_df: DataFrame, state_df: DataFrame, batch_name: str) -> None:
        range_aggs = F.min(_filing_struct()).alias("oldest"), F.max(
            _filing_struct()
        ).alias("newest")
        reports_df = materialize(
            batch_df.groupBy(REPORT_KEY).agg(*range_aggs).join(state_df, REPORT_KEY)
        )
        recent_df = history_df = reports_df.select(*REPORT_KEY, inline("recent"))
        late_reports = measure(
            reports_df.filter(
                f"size(recent) >= {_RECENT_FILINGS} AND oldest < recent[0]"
            ).drop("recent")
        )
        if late_reports.n_rows:
            history_df = recent_df.union(
                _neighbours(
                    self._seen.read_near(late_reports.frame, before=batch_name),
                    late_reports,
                )
            ).distinct()
        filings_df = batch_df.withColumn("is_new", lit(True)).unionByName(
            history_df.withColumn("is_new", lit(False))
        )
        revision_columns = {
            "previous_filing_id": "previous.filing_id",
            "previous_t": "previous.filed_t",
            "change_pct": percent_change("filed_t", "previous.filed_t"),
            "is_large": f"100BD * abs(filed_t - previous.filed_t) >= {ALERT_THRESHOLD_PERCENT}BD * previous.filed_t",
        }
        revisions_df = with_previous_row(
            filings_df, REPORT_KEY, FILING_ORDER, ["filing_id", "filed_t", "is_new"]
        )
        # Keep new filings that trigger an alert, and re-evaluate existing filings whose predecessor is new.
        changes_df = revisions_df.select(
            "*", *aliased_columns(revision_columns)
        ).filter("if(is_new, is_large, previous.is_new)")
        self.alerts.upsert(changes_df, batch_name, deleted=~col("is_large"))
        self._seen.append(batch_df, batch_name)
        self._recent.table.append(
            _collect_recent_filings(recent_df.unionByName(batch_df)), batch_name
        )


class FilingsAfterRevocation(StreamJob):
    """Joins each announced revocation to the installation's emissions filed within ``POST_REVOCATION_WINDOW``."""

    feeds = (UPDATES, FILINGS)

    def writer(self) -> DataStreamWriter:
        # Bucket time by the length of the join window, so a revocation can match in only two buckets.
        time_bucket = floor_div_duration(col("moment"), POST_REVOCATION_WINDOW)
        n_salts = self.lanes()
        revocations_df = (
            self.read(UPDATES)
            .filter(f"permit_revocation_date IS NOT NULL AND {NOT_REMOVED}")
            .dropDuplicates(["update_id"])
            .selectExpr(
                *INSTALLATION_KEY,
                "update_id",
                "installation_id",
                "unix_micros(changed_at) AS moment",
            )
            .withColumn("period", explode(array(time_bucket, time_bucket + 1)))
            .withColumn("lane", expr(f"explode(sequence(0L, {n_salts - 1}L))"))
            .withColumnRenamed("moment", "announced")
        )
        filings_df = (
            self.read(FILINGS)
            .filter(_HAS_EMISSIONS)
            .dropDuplicates(["filing_id"])
            .selectExpr(
                *REPORT_KEY,
                "filing_id",
                "verified_emissions",
                "unix_micros(filed_at) AS moment",
            )
            .withColumns(
                {
                    "period": time_bucket,
                    "lane": expr(f"pmod(xxhash64(filing_id), {n_salts})"),
                }
            )
        )
        pairs_df = (
            revocations_df.join(filings_df, [*INSTALLATION_KEY, "period", "lane"])
            .filter(
                f"moment - announced BETWEEN 0 AND {to_microseconds(POST_REVOCATION_WINDOW)}"
            )
            .select(as_schema(_PAIR_SCHEMA).names)
        )
        return pairs_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_PAIR_SCHEMA).parquet(f"{self.folder}/pairs")


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored filings as a stream and return an alert for each large revision."""
    return RevisionAlerts(spark, data_dir, out_dir).replay()


def stream_filings_after_revocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay both stored feeds as streams and return the emissions filed soon after a permit revocation."""
    return FilingsAfterRevocation(spark, data_dir, out_dir).replay()


def _filing_struct() -> Column:
    return struct(*FILING_ORDER, "filed_t")


def _collect_recent_filings(filings_df: DataFrame) -> DataFrame:
    """Collect each report's latest filings into a sorted ``recent`` array. Each task shuffles only its local top N."""
    recency_rank = row_number().over(
        Window.partitionBy(REPORT_KEY).orderBy(*map(desc, FILING_ORDER))
    )
    latest_df = filings_df.withColumn("age", recency_rank).filter(
        col("age") <= _RECENT_FILINGS
    )
    return latest_df.groupBy(REPORT_KEY).agg(
        sort_array(collect_list(_filing_struct())).alias("recent")
    )


def _neighbours(stored_df: DataFrame, filing_ranges: MaterializedTable) -> DataFrame:
    """Return the stored filings within each report's range of new filings, plus the nearest one on either side."""
    history_df = lookup_join(
        stored_df.select(*REPORT_KEY, _filing_struct().alias("filing")),
        filing_ranges,
        REPORT_KEY,
    )
    adjacent_expr = "array(max(filing) FILTER (WHERE filing < oldest), min(filing) FILTER (WHERE filing > newest))"
    adjacent_df = history_df.groupBy(REPORT_KEY).agg(
        expr(f"array_compact({adjacent_expr}) AS ends")
    )
    in_range_df = history_df.filter("filing BETWEEN oldest AND newest").select(
        *REPORT_KEY, "filing.*"
    )
    return in_range_df.union(adjacent_df.select(*REPORT_KEY, inline("ends")))
