"""Rebuild all published outputs from one input snapshot, in three resumable stages.

Stages write under ``<out_dir>/stages`` and exchange data through those files. Each is labelled with the
input fingerprint, so a restart skips completed stages and a new snapshot triggers a full rebuild.
Readers use ``<out_dir>/releases``, which references a snapshot only once all its stages are complete.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fluebook.errors import CheckFailed, InputError
from fluebook.functions.columns import aliased_columns
from fluebook.operators.concurrency import run_concurrently
from fluebook.operators.joins import union_by_name
from fluebook.operators.lineage import materialize, resolve_output_dir
from fluebook.plans.publication.summary import build_summary_profiles, write_summary
from fluebook.plans.quality.checks import enforce_checks, reporting_failure, run_checks
from fluebook.plans.regions.assignment import (
    read_assignment,
    region_assignment,
    write_assignment,
)
from fluebook.plans.regions.context import compute_region_usage, write_context
from fluebook.plans.regions.statistics import parse_national_inventory
from fluebook.plans.sites.extract import validate_and_write_artifacts, write_extract
from fluebook.plans.sites.figures import total
from fluebook.plans.sites.map_layer import DISPLAY_LABELS
from fluebook.plans.sites.profile import TONNES
from fluebook.plans.sites.site_table import (
    MT,
    POINT_PROPERTIES,
    point_features,
    site_table,
)
from fluebook.scheme import ALLOCATION_YEARS, TRAJECTORY_YEARS, YEAR
from fluebook.sources.attribution import MANIFEST, read_manifest
from fluebook.sources.commits import CommitFolder
from fluebook.sources.csv_files import read_csv, write_csv
from fluebook.sources.geojson import read_points, write_points
from fluebook.sources.inputs import has_input, input_fingerprint, read_inputs
from fluebook.sources.tables import write_parquet

log = logging.getLogger(__name__)

STAGES = ("extract", "context", "site_data")

_INPUT_TABLES = ("installations", "installation_years", "region_shapes", "stat_files")
_METRIC_NAMES = (
    "extract_rows",
    "map_rows",
    "assignment_rows",
    "site_rows",
    "assigned",
    "features",
    TONNES,
)


class RebuildRun:
    """A single pipeline run over the current contents of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._snapshot = self._fingerprint()
        self._register, self._yearly, self._shapes, self._stat_files = read_inputs(
            spark, data_dir, *_INPUT_TABLES
        )
        self._stages = CommitFolder(spark, f"{out_dir}/stages")
        self._releases = CommitFolder(spark, f"{out_dir}/releases")

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run pending stages through ``until`` and return their names. Failed checks raise :class:`CheckFailed`."""
        writers = dict(
            zip(
                STAGES,
                (self._write_extract, self._write_context, self._write_site_data),
                strict=True,
            )
        )
        executed_stages = []
        for stage in STAGES[: STAGES.index(until) + 1]:
            if not self._stages.find(f"{self._snapshot}-{stage}"):
                log.info("Running stage %s of snapshot %s", stage, self._snapshot)
                with self._stages.writing(f"{self._snapshot}-{stage}") as folder:
                    writers[stage](folder)
                executed_stages.append(stage)
        return executed_stages

    def release(self) -> DataFrame:
        """Reconcile the outputs of the completed stages, and commit them as the current release if they match."""
        folders = _get_stage_dirs(self._stages, self._snapshot, STAGES)
        with self._releases.writing(self._snapshot) as release_dir:
            counts = write_parquet(
                reconciliation(self._spark, folders), f"{release_dir}/reconciliation"
            )
            row_counts_match = "extract_rows = map_rows AND extract_rows = assignment_rows AND extract_rows = site_rows"
            enforce_checks(
                run_checks(
                    counts,
                    same_rows=expr(f"count_if(NOT ({row_counts_match}))"),
                    same_tonnes=expr(f"count_if({TONNES} != extract_tonnes)"),
                )
            )
            if self._fingerprint() != self._snapshot:
                raise CheckFailed("the inputs changed during the run")
        return counts.select("country", *_METRIC_NAMES)

    def _fingerprint(self) -> str:
        optional_inputs = (
            [MANIFEST] if has_input(self._spark, self._data_dir, MANIFEST) else []
        )
        return input_fingerprint(
            self._spark, self._data_dir, *_INPUT_TABLES, *optional_inputs
        )

    def _write_extract(self, folder: str) -> None:
        unused_columns = [
            f"allocation_{year}"
            for year in TRAJECTORY_YEARS
            if year not in ALLOCATION_YEARS
        ]
        sites, extract = write_extract(
            build_summary_profiles(self._register, self._yearly).drop(*unused_columns),
            folder,
        )
        validate_and_write_artifacts(
            self._register, sites, extract, self._data_dir, folder
        )

    def _write_context(self, folder: str) -> None:
        assignment = materialize(region_assignment(self._profiles(), self._shapes))
        write_assignment(assignment, f"{folder}/region_assignment")
        usage = materialize(
            compute_region_usage(assignment, self._shapes, self._stat_files)
        )
        manifest = read_manifest(self._spark, self._data_dir)
        write_context(
            usage,
            parse_national_inventory(self._stat_files),
            self._stat_files,
            manifest,
            f"{folder}/context",
        )

    def _write_site_data(self, folder: str) -> None:
        sites = self._profiles()
        table = site_table(
            sites,
            read_assignment(
                self._spark, f"{self._folder_of('context')}/region_assignment"
            ),
        )
        run_concurrently(
            self._spark,
            lambda: write_csv(table, f"{folder}/site_table"),
            lambda: write_points(
                point_features(table), f"{folder}/point_features", POINT_PROPERTIES
            ),
            lambda: write_summary(sites, f"{folder}/summary"),
        )

    def _profiles(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder_of('extract')}/profiles")

    def _folder_of(self, stage: str) -> str:
        return _get_stage_dirs(self._stages, self._snapshot, [stage])[stage]


def get_current_release(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Return the output directory of each stage in the latest release. All belong to the same snapshot."""
    releases = CommitFolder(spark, f"{out_dir}/releases").commits()
    if not releases:
        raise InputError(f"Nothing has been released in {out_dir}")
    return _get_stage_dirs(
        CommitFolder(spark, f"{out_dir}/stages"), releases[-1].label, STAGES
    )


def reconciliation(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Read the published files back and compute their row counts and total emissions per country."""
    extract = spark.read.parquet(f"{folders['extract']}/extract")
    map_layer = spark.read.parquet(f"{folders['extract']}/map_layer")
    assignment = read_assignment(spark, f"{folders['context']}/region_assignment")
    table = read_csv(spark, f"{folders['site_data']}/site_table")
    features = read_points(
        spark, f"{folders['site_data']}/point_features", StructType().add("c", "string")
    )
    country_lookup = extract.selectExpr("installation_id AS id", "country")
    tonnes_expr = f"bigint(round(double({MT}) * 1e6)) AS {TONNES}"
    partials = [
        extract.selectExpr(
            "country", "1 AS extract_rows", f"bigint(em_{YEAR}_t) AS extract_tonnes"
        ),
        map_layer.selectExpr(
            f"`{DISPLAY_LABELS['country']}` AS country", "1 AS map_rows"
        ),
        assignment.join(country_lookup, "id", "left").selectExpr(
            "country", "1 AS assignment_rows"
        ),
        table.selectExpr(
            "country",
            "1 AS site_rows",
            "int(nuts2 IS NOT NULL) AS assigned",
            tonnes_expr,
        ),
        features.selectExpr("c AS country", "1 AS features"),
    ]
    aggregations = {
        metric: total(metric) for metric in (*_METRIC_NAMES, "extract_tonnes")
    }
    return (
        union_by_name(partials).groupBy("country").agg(*aliased_columns(aggregations))
    )


def rebuild_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and release all published files, and reconcile them per country.

    One run builds the extract, and a second run resumes from its output, just as it would after an
    interruption. If a check fails, the failure is logged, the previous release stays current
    and an empty DataFrame is returned.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    with reporting_failure(spark):
        RebuildRun(spark, data_dir, out_dir).run(until=STAGES[0])
        resumed_run = RebuildRun(spark, data_dir, out_dir)
        resumed_run.run()
        return resumed_run.release()
    return spark.range(0).selectExpr(
        "string(null) AS country", *[f"id AS {metric}" for metric in _METRIC_NAMES]
    )


def _get_stage_dirs(
    stages: CommitFolder, snapshot: str, stage_names: Sequence[str]
) -> dict[str, str]:
    committed_paths = {commit.label: commit.path for commit in stages.commits()}
    missing_stages = [
        name for name in stage_names if f"{snapshot}-{name}" not in committed_paths
    ]
    if missing_stages:
        raise InputError(
            f"Missing input: snapshot {snapshot} has no finished stage {', '.join(missing_stages)}"
        )
    return {name: committed_paths[f"{snapshot}-{name}"] for name in stage_names}
