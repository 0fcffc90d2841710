"""The extract: validated, unrounded site records from which all other published outputs are derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fluebook.operators.concurrency import run_concurrently
from fluebook.plans.quality.checks import (
    enforce_checks,
    reporting_failure,
    run_site_checks,
)
from fluebook.plans.reports.totals import compute_sector_extents
from fluebook.plans.sites.map_layer import map_layer, write_map_layer
from fluebook.plans.sites.profile import TONNES, build_site_profiles
from fluebook.scheme import (
    BASELINE_YEARS,
    NOT_REPORTED,
    PREVIOUS_YEAR,
    TRAJECTORY_YEARS,
    YEAR,
)
from fluebook.sources.commits import atomic_publish
from fluebook.sources.documents import write_document
from fluebook.sources.inputs import SNAPSHOT_TABLES, read_snapshot
from fluebook.sources.schemas import INSTALLATION_KEY
from fluebook.sources.tables import write_parquet

_BASELINE_PERIOD = f"{BASELINE_YEARS[0]}_{BASELINE_YEARS[-1] % 100}"

_EXTRACT_COLUMNS = (
    "installation_id",
    "country",
    "installation_name",
    "activity_code",
    "activity",
    "nace",
    "permit_id",
    "permit_revocation_date",
    "city",
    "postal_code",
    "year_first_emissions",
    "year_last_emissions",
    "account_holder",
    "holder_lei",
    "lat",
    "lon",
    "coord_source",
    f"double(tonnes_{PREVIOUS_YEAR}) AS em_{PREVIOUS_YEAR}_t",
    f"double({TONNES}) AS em_{YEAR}_t",
    "last_year AS em_last_year",
    "double(last_tonnes) AS em_last_value_t",
    "int(n_positive_reports) AS n_years_with_emissions",
    f"baseline AS em_base_{_BASELINE_PERIOD}_t",
    f"change AS change_vs_{_BASELINE_PERIOD}_pct",
    "source_base",
    "as_of",
)


def build_extract_table(sites: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the 26 published columns from the site profiles, followed by ``extra_exprs``."""
    return sites.selectExpr(*_EXTRACT_COLUMNS, *extra_exprs)


def build_extract_checks(extract: DataFrame) -> DataFrame:
    """Return the data quality checks an extract must pass before any output is published from it."""
    return run_site_checks(
        extract, f"em_{YEAR}_t", f"em_{PREVIOUS_YEAR}_t", "em_last_value_t"
    )


def provenance(register: DataFrame, extract: DataFrame) -> DataFrame:
    """Return one row with the extract's retained and dropped installation counts and its snapshot dates."""
    extract_rows = extract.selectExpr("true AS kept", "em_last_year", "as_of")
    source_rows = register.filter("universo_estacionarias").selectExpr("false AS kept")
    return extract_rows.unionByName(source_rows, allowMissingColumns=True).selectExpr(
        "count_if(kept) AS n_rows",
        f"{len(extract.columns)} AS n_columns",
        "count_if(NOT kept) AS stationary_in_base",
        "count_if(NOT kept) - count_if(kept) AS dropped_without_coordinates",
        "count(em_last_year) AS rows_with_any_emission",
        "sort_array(collect_set(as_of)) AS as_of",
    )


def write_provenance(
    register: DataFrame, extract: DataFrame, data_dir: str, path: str
) -> DataFrame:
    """Write the provenance metrics and processing metadata as one JSON document, and read the metrics back."""
    metrics = provenance(register, extract)
    metadata = {
        "input_folder": lit(data_dir),
        "inputs": lit(list(SNAPSHOT_TABLES)),
        "columns": lit(extract.columns),
        "join_key": lit(INSTALLATION_KEY),
        "not_reported_rule": lit(
            f"An amount of {NOT_REPORTED} was not reported. It is read as null, not as zero."
        ),
    }
    write_document(metrics.withColumns(metadata), path)
    return register.sparkSession.read.json(path, metrics.schema)


def write_extract(sites: DataFrame, publish_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``profiles`` for downstream stages and ``extract`` sorted by id, and return both."""
    profiles = write_parquet(sites, f"{publish_dir}/profiles")
    return profiles, write_parquet(
        build_extract_table(profiles).orderBy("installation_id"),
        f"{publish_dir}/extract",
    )


def validate_and_write_artifacts(
    register: DataFrame,
    sites: DataFrame,
    extract: DataFrame,
    data_dir: str,
    publish_dir: str,
) -> None:
    """Validate a written extract and, if it passes, write ``provenance``, ``sector_profile`` and ``map_layer``."""
    enforce_checks(build_extract_checks(extract))
    run_concurrently(
        sites.sparkSession,
        lambda: write_provenance(
            register, extract, data_dir, f"{publish_dir}/provenance"
        ),
        lambda: write_parquet(
            compute_sector_extents(sites), f"{publish_dir}/sector_profile"
        ),
        lambda: write_map_layer(map_layer(sites), extract, f"{publish_dir}/map_layer"),
    )


def build_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the extract with its provenance, sector profile and map layer.

    If a check fails, the failure is logged and the previous output remains current. The written
    extract is returned either way, so the invalid rows can be inspected.
    """
    register, yearly = read_snapshot(spark, data_dir)
    unused_columns = [
        *(f"tonnes_{y}" for y in TRAJECTORY_YEARS[:-2]),
        *(f"allocation_{y}" for y in TRAJECTORY_YEARS),
    ]
    with reporting_failure(spark), atomic_publish(spark, out_dir) as publish_dir:
        sites, extract = write_extract(
            build_site_profiles(register, yearly).drop(*unused_columns), publish_dir
        )
        validate_and_write_artifacts(register, sites, extract, data_dir, publish_dir)
    return extract


def extract_provenance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the extract's inputs and its retained and dropped row counts, for snapshot traceability."""
    register, yearly = read_snapshot(spark, data_dir)
    extract = build_extract_table(build_site_profiles(register, yearly))
    with atomic_publish(spark, out_dir) as publish_dir:
        return write_provenance(
            register, extract, data_dir, f"{publish_dir}/provenance"
        )
