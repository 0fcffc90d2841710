"""Streaming jobs that incrementally update the published sector totals and region assignment."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnull, zip_with
from pyspark.sql.streaming import DataStreamWriter

from fluebook.functions.columns import is_distinct_from
from fluebook.operators.lineage import materialize
from fluebook.plans.regions.assignment import RegionLocator
from fluebook.plans.sites.profile import get_geocoded_sites, load_sites, trajectory
from fluebook.plans.updates.feeds import (
    FILING_ORDER,
    NOT_REMOVED,
    NOT_WITHDRAWN,
    UPDATE_ORDER,
    get_latest_updates,
    filter_valid_filings,
)
from fluebook.scheme import TRAJECTORY_YEARS
from fluebook.sources.inputs import SNAPSHOT_TABLES, input_fingerprint, read_input
from fluebook.sources.schemas import INSTALLATION_KEY, REPORT_KEY
from fluebook.sources.tables import DELETED_COLUMN, AppendOnlyTable, KeyedTable
from fluebook.streaming.jobs import FILINGS, UPDATES, StreamJob, each_batch
from fluebook.streaming.lookups import StateLookup

_TOTAL_COLUMNS = ("tonnes", "n_emitting", "n_refiled")


class SectorTotals(StreamJob):
    """Publishes yearly sector totals after each batch, as corrections replace earlier reports.

    Each batch applies its deltas to the totals instead of re-aggregating all sites.
    A batch looks up only its own installations in Spark's state store.
    """

    @cached_property
    def totals(self) -> AppendOnlyTable:
        """Every version of the totals, starting with those of the base snapshot."""
        schema = "sector string, year int, tonnes bigint, n_emitting bigint, n_refiled bigint"
        return AppendOnlyTable(self.spark, f"{self.folder}/totals", schema)

    @cached_property
    def _installations(self) -> StateLookup:
        """Each installation's site count per sector and current report per year. Snapshot reports have no filing ID."""
        schema = """registry_code string, installation_identifier bigint,
            sectors array<struct<sector: string, n_sites: bigint>>,
            reports array<struct<filed_at: timestamp, filing_id: bigint, tonnes: bigint>>"""
        return StateLookup(
            self.spark, f"{self.folder}/installations", schema, INSTALLATION_KEY
        )

    def writer(self) -> DataStreamWriter:
        lookup_table = self._installations.table
        lookup_table.start_from(
            self._first_entries(),
            input_fingerprint(self.spark, self.data_dir, *SNAPSHOT_TABLES),
        )
        if not self.totals.batches():
            self._publish(
                _compute_total_deltas(
                    lookup_table.snapshot().withColumn(
                        "earlier", F.slice("reports", 1, 0)
                    )
                ),
                "snapshot",
            )
        filings = filter_valid_filings(self.read(FILINGS)).filter(
            col("period_year") >= TRAJECTORY_YEARS[0]
        )
        tonnes_expr = (
            f"if({NOT_WITHDRAWN}, greatest(verified_emissions, 0), 0) AS tonnes"
        )
        filings = filings.selectExpr(
            *REPORT_KEY, f"struct({', '.join(FILING_ORDER)}, {tonnes_expr}) AS filing"
        )
        return self._installations.each_batch(filings, filings, self._store)

    def result(self) -> DataFrame:
        return self.totals.read_last()

    def _first_entries(self) -> DataFrame:
        snapshot_report_expr = "struct(timestamp(null) AS filed_at, bigint(null) AS filing_id, greatest(tonnes, 0) AS tonnes)"
        return (
            load_sites(self.spark, self.data_dir, TRAJECTORY_YEARS)
            .groupBy(*INSTALLATION_KEY, trajectory().alias("yearly"), "sector")
            .agg(count("*").alias("n_sites"))
            .groupBy(*INSTALLATION_KEY, "yearly")
            .agg(expr("sort_array(collect_list(struct(sector, n_sites))) AS sectors"))
            .withColumn(
                "reports", expr(f"transform(yearly, tonnes -> {snapshot_report_expr})")
            )
        )

    def _store(self, batch_df: DataFrame, entries: DataFrame, batch_name: str) -> None:
        latest_per_year_sql = ", ".join(
            f"max(filing) FILTER (WHERE period_year = {year})"
            for year in TRAJECTORY_YEARS
        )
        latest_filings = batch_df.groupBy(INSTALLATION_KEY).agg(
            expr(f"array({latest_per_year_sql}) AS filed")
        )
        updated = entries.withColumnRenamed("reports", "earlier").join(
            latest_filings, INSTALLATION_KEY
        )
        updated = materialize(
            updated.withColumn(
                "reports", zip_with("earlier", "filed", lambda a, b: greatest(a, b))
            )
        )
        self._installations.table.append(updated, batch_name)
        self._publish(
            self.totals.read_last().unionByName(_compute_total_deltas(updated)),
            batch_name,
        )

    def _publish(self, partial_totals: DataFrame, batch_name: str) -> None:
        self.totals.append(
            partial_totals.groupBy("sector", "year").agg(
                *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
            ),
            batch_name,
        )


class LiveRegionAssignment(StreamJob):
    """Keeps each site's region up to date as installations are added, moved or removed."""

    feeds = (UPDATES,)

    @cached_property
    def assignment(self) -> KeyedTable:
        """The current region of every site."""
        schema = "installation_id string, nuts2 string, nuts2_method string, changed_at timestamp, update_id bigint"
        return KeyedTable(
            self.spark,
            f"{self.folder}/assignment",
            schema,
            ["installation_id"],
            UPDATE_ORDER,
        )

    def writer(self) -> DataStreamWriter:
        locator = RegionLocator(read_input(self.spark, self.data_dir, "region_shapes"))

        def assign_regions(installations: DataFrame) -> DataFrame:
            points = get_geocoded_sites(installations).select(
                "installation_id", "lon", "lat"
            )
            return locator(points).select("installation_id", "nuts2", "nuts2_method")

        def upsert_batch(updates: DataFrame, batch_name: str) -> None:
            latest = get_latest_updates(updates)
            changes = latest.join(
                assign_regions(latest.filter(NOT_REMOVED)), "installation_id", "left"
            )
            self.assignment.upsert(changes, batch_name, deleted=isnull("nuts2_method"))

        fingerprint = input_fingerprint(
            self.spark, self.data_dir, "installations", "region_shapes"
        )
        self.assignment.start_from(
            assign_regions(read_input(self.spark, self.data_dir, "installations")),
            fingerprint,
        )
        return each_batch(self.read(UPDATES), "append", upsert_batch)

    def result(self) -> DataFrame:
        """Return each updated installation with its current region and its region in the base snapshot."""
        previous = self.assignment.snapshot().selectExpr(
            "installation_id", "nuts2 AS previous_nuts2"
        )
        current = self.assignment.changes().selectExpr(
            "installation_id", "update_id", f"NOT {DELETED_COLUMN} AS is_site", "nuts2"
        )
        joined = current.join(previous, "installation_id", "left")
        return joined.withColumn(
            "region_changed", is_distinct_from("nuts2", "previous_nuts2")
        )


def stream_sector_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored filings into the yearly sector totals."""
    return SectorTotals(spark, data_dir, out_dir).replay()


def stream_region_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored updates into the region assignment and return the net change per updated installation."""
    return LiveRegionAssignment(spark, data_dir, out_dir).replay()


def _compute_total_deltas(installations: DataFrame) -> DataFrame:
    """Compute the deltas to the sector and year totals when ``reports`` replaces the ``earlier`` reports."""
    old_tonnes = "coalesce(before.tonnes, 0)"
    new_tonnes = "after.tonnes"
    return (
        installations.selectExpr("*", "posexplode(reports) AS (place, after)")
        .selectExpr("*", "get(earlier, place) AS before", "inline(sectors)")
        .selectExpr(
            "sector",
            f"place + {TRAJECTORY_YEARS[0]} AS year",
            f"n_sites * ({new_tonnes} - {old_tonnes}) AS tonnes",
            f"n_sites * (int({new_tonnes} > 0) - int({old_tonnes} > 0)) AS n_emitting",
            "n_sites * int(before.filing_id IS NULL AND after.filing_id IS NOT NULL) AS n_refiled",
        )
    )
