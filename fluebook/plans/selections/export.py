"""CSV export of saved selections."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, spark_partition_id

from fluebook.operators.joins import union_by_name
from fluebook.operators.lineage import materialize
from fluebook.plans.selections.members import load_selections, members
from fluebook.plans.sites.classes import with_rank
from fluebook.plans.sites.figures import IS_EMITTER, filter_emitters
from fluebook.plans.sites.site_table import select_site_columns
from fluebook.scheme import ALLOCATION_YEARS, TRAJECTORY_YEARS
from fluebook.sources.commits import atomic_publish
from fluebook.sources.csv_files import write_csv
from fluebook.sources.schemas import INSTALLATION_KEY

# Site profile and region assignment columns that are neither filtered on nor exported.
_UNUSED_COLUMNS = (
    *INSTALLATION_KEY,
    *(
        "permit_revocation_date",
        "year_last_emissions",
        "coord_source",
        "as_of",
        "source_base",
    ),
    *("closed", "first_year", "last_excluded_year", "nuts2_method", "n_containing"),
    *(
        f"allocation_{year}"
        for year in TRAJECTORY_YEARS
        if year not in ALLOCATION_YEARS
    ),
)

# A selection is large if it averages at least this many rows per partition that contains it.
_MIN_ROWS_PER_FILE = 1000

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


def build_export_rows(selections: DataFrame, sites: DataFrame) -> DataFrame:
    """Return ``selection_id`` and the site table columns for every member. Ranks are global, not per selection."""
    # Materialize first, or the ranking's sampling pass would recompute the joins and region assignment for every site.
    sites = materialize(sites.drop(*_UNUSED_COLUMNS))
    ranked = union_by_name(
        [with_rank(filter_emitters(sites)), sites.filter(f"({IS_EMITTER}) IS NOT TRUE")]
    )
    return select_site_columns(members(selections, ranked), "selection_id")


def export_selections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one CSV directory per non-empty selection, at tonne precision."""
    export_rows = build_export_rows(*load_selections(spark, data_dir))
    # Large selections span many files anyway, so they skip the shuffle. Rebalance the rest to avoid small files.
    is_large = col("selection_id").isin(_get_large_selection_ids(export_rows))
    repartitioned = export_rows.filter(is_large).union(
        export_rows.filter(~is_large).hint("rebalance", "selection_id")
    )
    with atomic_publish(spark, out_dir) as staging_dir, _concurrent_file_writers(spark):
        write_csv(
            repartitioned, f"{staging_dir}/selections", partition_by=["selection_id"]
        )
    return export_rows


def _get_large_selection_ids(export_rows: DataFrame) -> list[int]:
    """Return the IDs of large selections, largest first, capped below the per-task limit on open files."""
    partition_counts = (
        export_rows.select("selection_id", spark_partition_id().alias("task"))
        .groupBy("selection_id", "task")
        .count()
    )
    selection_sizes = partition_counts.groupBy("selection_id").agg(
        F.sum("count").alias("n_rows"), avg("count").alias("per_file")
    )
    large_selections = selection_sizes.filter(
        col("per_file") >= _MIN_ROWS_PER_FILE
    ).orderBy(desc("n_rows"), "selection_id")
    return [
        row.selection_id
        for row in large_selections.limit(_MAX_OPEN_FILES - 1).collect()
    ]


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to avoid a per-task sort, unless the session sets its own limit."""
    is_unset = spark.conf.get(_OPEN_FILES_SETTING, None) is None
    if is_unset:
        spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_OPEN_FILES_SETTING)
