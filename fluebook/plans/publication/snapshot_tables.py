"""Store a snapshot as two bucketed tables, so that reports and ad hoc queries avoid the raw input and a shuffle.

``<name>_sites`` holds the extract with each site's classifications and rank. ``<name>_yearly`` holds every yearly
row, with "not reported" as null. Both are bucketed identically by installation key: ``country`` or
``registry_code``, plus the identifier.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fluebook.functions.columns import aliased_columns
from fluebook.functions.numbers import null_if_unreported
from fluebook.operators.joins import splittable_join
from fluebook.plans.reports.trend import report_sum_expressions
from fluebook.plans.sites.classes import with_rank
from fluebook.plans.sites.extract import build_extract_table
from fluebook.plans.sites.profile import TONNES, get_geocoded_sites, with_reports
from fluebook.sources.buckets import BucketedTable, require_replaceable
from fluebook.sources.commits import published, atomic_publish
from fluebook.sources.documents import write_document
from fluebook.sources.inputs import read_snapshot
from fluebook.sources.schemas import AMOUNT_COLUMNS, INSTALLATION_KEY

DEFAULT_SNAPSHOT_NAME = "snapshot"

_ROWS_PER_BUCKET = 10_000_000
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

# A single task reads each bucket. If a bucket exceeds both skew thresholds, the table is read as plain files instead.
_CROWDED_ROWS = 2 * _ROWS_PER_BUCKET
_CROWDED_FACTOR = 4

_BUCKET_KEYS = {
    "sites": ("country", "installation_identifier"),
    "yearly": INSTALLATION_KEY,
}
_COUNT_EXPRS = {
    "n_rows": "count(*)",
    "n_reported": "count(verified_emissions)",
    "n_excluded": "count_if(excluded)",
}
_SUM_EXPRS = {"emitted_t": "sum(verified_emissions)", "allocated_t": "sum(allocation)"}


@dataclass(frozen=True)
class StoredSnapshot:
    """The two stored tables. They are ``co_located`` unless a hot installation key skews its bucket."""

    sites: DataFrame
    yearly: DataFrame
    co_located: bool

    def profiles(self, years: Collection[int] | None = None) -> DataFrame:
        """Return the site profiles used as input to the reports and the summary document."""
        extra_aggs = aliased_columns(report_sum_expressions()) if years is None else []
        return with_reports(
            self._keyed_sites(), self.yearly, years, extra_aggs, self.co_located
        )

    def contents(self) -> DataFrame:
        """Summarize the stored data per site. Installations that only have yearly rows get an empty id."""
        sites = self._keyed_sites().select(
            *INSTALLATION_KEY, "installation_id", "sector", "status", "rank"
        )
        totals = self.yearly.groupBy(INSTALLATION_KEY).agg(
            *aliased_columns(_COUNT_EXPRS | _SUM_EXPRS)
        )
        if self.co_located:
            joined = sites.join(totals, INSTALLATION_KEY, "full")
        else:
            unmatched = totals.join(
                sites.select(INSTALLATION_KEY).distinct(), INSTALLATION_KEY, "left_anti"
            )
            joined = splittable_join(
                sites, totals, INSTALLATION_KEY, "left"
            ).unionByName(unmatched, allowMissingColumns=True)
        return joined.fillna({"installation_id": "", **dict.fromkeys(_COUNT_EXPRS, 0)})

    def _keyed_sites(self) -> DataFrame:
        return self.sites.selectExpr(
            "*",
            "country AS registry_code",
            "permit_revocation_date IS NOT NULL AS closed",
        )


def write_snapshot(
    register: DataFrame, yearly: DataFrame, folder: str, n_buckets: int | None = None
) -> None:
    """Write both tables and their ``layout`` metadata. By default the bucket count scales with the yearly row count."""
    spark = register.sparkSession
    if n_buckets is None:
        target_buckets = max(
            spark.sparkContext.defaultParallelism, yearly.count() // _ROWS_PER_BUCKET
        )
        n_buckets = min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))

    def write_bucketed(suffix: str, df: DataFrame) -> BucketedTable:
        return BucketedTable.written(
            df, f"{folder}/{suffix}", _BUCKET_KEYS[suffix], n_buckets
        )

    yearly_table = write_bucketed(
        "yearly",
        yearly.withColumns(
            {column: null_if_unreported(column) for column in AMOUNT_COLUMNS}
        ),
    )
    is_balanced = _has_balanced_buckets(yearly_table)
    profiles = with_reports(
        get_geocoded_sites(register),
        yearly_table.read() if is_balanced else yearly_table.read_files(),
    )
    sites = build_extract_table(
        profiles, "installation_identifier", "sector", "status", "revoked_year", TONNES
    )
    site_table = write_bucketed("sites", with_rank(sites).drop(TONNES))

    layout = {
        "n_buckets": n_buckets,
        "is_even": is_balanced and _has_balanced_buckets(site_table),
        "sites": site_table.columns,
        "yearly": yearly_table.columns,
    }
    write_document(
        spark.range(1).select([lit(v).alias(name) for name, v in layout.items()]),
        f"{folder}/layout",
    )


def open_snapshot(
    spark: SparkSession, out_dir: str, name: str = DEFAULT_SNAPSHOT_NAME
) -> StoredSnapshot:
    """Open the snapshot published in ``out_dir`` from any session, and register its tables in that session's catalog."""
    return _register_snapshot_tables(spark, published(spark, out_dir), name)


def build_snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = DEFAULT_SNAPSHOT_NAME,
    n_buckets: int | None = None,
) -> DataFrame:
    """Store a snapshot as the tables ``snapshot_sites`` and ``snapshot_yearly``, and summarize their contents.

    The catalog entries are replaced only after both new tables are fully written.
    """
    register, yearly = read_snapshot(spark, data_dir)
    for suffix in _BUCKET_KEYS:
        require_replaceable(spark, f"{name}_{suffix}")
    with atomic_publish(spark, out_dir) as folder:
        write_snapshot(register, yearly, folder, n_buckets)
    return _register_snapshot_tables(spark, folder, name).contents()


def _register_snapshot_tables(
    spark: SparkSession, folder: str, name: str
) -> StoredSnapshot:
    layout = spark.read.json(
        f"{folder}/layout",
        "n_buckets int, is_even boolean, sites string, yearly string",
    ).first()
    dfs = []
    for suffix, bucket_key in _BUCKET_KEYS.items():
        table = BucketedTable(
            spark, f"{folder}/{suffix}", layout[suffix], bucket_key, layout.n_buckets
        )
        table.register(f"{name}_{suffix}")
        dfs.append(table.read() if layout.is_even else table.read_files())
    return StoredSnapshot(*dfs, co_located=layout.is_even)


def _has_balanced_buckets(table: BucketedTable) -> bool:
    max_rows, avg_rows = table.bucket_sizes()
    return max_rows <= max(_CROWDED_ROWS, _CROWDED_FACTOR * avg_rows)
