"""Quality gate that combines all pre-publication checks into a single report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, expr

from fluebook.operators.joins import splittable_join, union_by_name
from fluebook.operators.lineage import materialize
from fluebook.plans.quality.checks import (
    enforce_checks,
    check_row_count_parity,
    run_checks,
    run_site_checks,
)
from fluebook.plans.regions.assignment import check_region_overlap, with_region
from fluebook.plans.sites.map_layer import LAYER_INPUT_COLUMNS, map_layer
from fluebook.plans.sites.profile import (
    TONNES,
    build_histories,
    build_site_profiles,
    get_stationary_installations,
)
from fluebook.scheme import PREVIOUS_YEAR
from fluebook.sources.inputs import read_inputs
from fluebook.sources.schemas import INSTALLATION_KEY


def run_all_checks(
    register: DataFrame, yearly_reports: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Run the four checks that block publication and the three informational checks."""
    sites_with_region = with_region(
        build_site_profiles(register, yearly_reports), shapes
    )
    sites = materialize(
        sites_with_region.select(
            *LAYER_INPUT_COLUMNS, *INSTALLATION_KEY, "nuts2", "n_containing"
        )
    )
    min_emissions = build_histories(yearly_reports, tonnes="max(tonnes)").withColumn(
        "lowest", array_min("history.tonnes")
    )
    return union_by_name(
        [
            run_site_checks(sites, TONNES, f"tonnes_{PREVIOUS_YEAR}", "last_tonnes"),
            check_row_count_parity("map_row_parity", sites, map_layer(sites)),
            check_region_overlap(sites),
            _run_non_blocking_check(
                "has_coordinates",
                get_stationary_installations(register),
                "lat IS NULL OR lon IS NULL",
            ),
            _run_non_blocking_check(
                "history_non_negative",
                splittable_join(sites, min_emissions, INSTALLATION_KEY, "left"),
                "lowest < 0",
            ),
            _run_non_blocking_check("has_region", sites, "nuts2 IS NULL"),
        ]
    )


def publication_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-publication checks and report the violation count for each."""
    return run_all_checks(
        *read_inputs(
            spark, data_dir, "installations", "installation_years", "region_shapes"
        )
    )


def publication_gate(spark: SparkSession, data_dir: str) -> None:
    """Fail the run if any blocking check has a violation."""
    enforce_checks(publication_checks(spark, data_dir))


def _run_non_blocking_check(
    name: str, df: DataFrame, violation_condition: str
) -> DataFrame:
    return run_checks(
        df, blocking=False, **{name: expr(f"count_if({violation_condition})")}
    )
