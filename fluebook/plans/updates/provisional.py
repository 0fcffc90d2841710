"""Provisional figures for the not yet verified year, computed from the delivered files without imputation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when

from fluebook.functions.columns import aliased_columns
from fluebook.functions.numbers import percent, percent_change, positive_or_null
from fluebook.operators.concurrency import run_concurrently
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize, measure, resolve_output_dir
from fluebook.operators.ranking import latest_per_key
from fluebook.plans.sites.figures import IS_EMITTER, total
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.plans.updates.report_files import ReportStore
from fluebook.scheme import YEAR
from fluebook.sources.commits import atomic_publish
from fluebook.sources.inputs import read_input
from fluebook.sources.schemas import INSTALLATION_KEY
from fluebook.sources.tables import write_parquet

PROVISIONAL_YEAR = YEAR + 1

_PROVISIONAL_TONNES = f"tonnes_{PROVISIONAL_YEAR}"
_REPORT_EXPECTED = f"NOT closed AND {IS_EMITTER}"
_REPORT_MISSING = f"{_REPORT_EXPECTED} AND {_PROVISIONAL_TONNES} IS NULL"


def get_latest_provisional_reports(store: ReportStore) -> DataFrame:
    """Return each installation's latest valid provisional-year row, by received time, file name and line number."""
    reports = store.reports().filter(col("period_year") == PROVISIONAL_YEAR)
    timestamped = lookup_join(
        reports, store.files().select("file_name", "received_at"), ["file_name"]
    )
    return latest_per_key(
        timestamped, INSTALLATION_KEY, ["received_at", "file_name", "line_no"]
    )


def provisional_figures(sites: DataFrame) -> DataFrame:
    """Aggregate reported, expected and missing sites and the like-for-like change by country and sector."""
    emits_in_both_years = expr(f"{IS_EMITTER} AND {_PROVISIONAL_TONNES} > 0")
    before = total(when(emits_in_both_years, col(TONNES)))
    after = total(when(emits_in_both_years, col(_PROVISIONAL_TONNES)))
    aggregations = {
        "n_reported": count(_PROVISIONAL_TONNES),
        _PROVISIONAL_TONNES: total(_PROVISIONAL_TONNES),
        "n_expected": f"count_if({_REPORT_EXPECTED})",
        "n_missing": f"count_if({_REPORT_MISSING})",
        "n_same": count_if(emits_in_both_years),
        f"same_{YEAR}_t": before,
        f"same_{PROVISIONAL_YEAR}_t": after,
        "chg_pct": percent_change(after, before),
        "compared_pct": percent(before, total(positive_or_null(TONNES))),
    }
    return sites.groupBy("country", "sector").agg(*aliased_columns(aggregations))


def build_provisional_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered files and publish provisional figures, latest reports, unmatched reports and missing sites.

    Deliveries to the same ``out_dir`` accumulate. Invalid lines and rejected files are recorded under ``loads``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    profiles = load_sites(spark, data_dir, [YEAR])
    store = ReportStore(spark, f"{out_dir}/loads")
    store.load(read_input(spark, data_dir, "report_files"))
    reports = measure(get_latest_provisional_reports(store))
    columns = (
        "installation_id",
        "country",
        "sector",
        "closed",
        TONNES,
        f"verified_emissions AS {_PROVISIONAL_TONNES}",
    )
    joined = lookup_join(profiles, reports, INSTALLATION_KEY, "left")
    sites = materialize(joined.selectExpr(*INSTALLATION_KEY, *columns))
    site_keys = sites.select(INSTALLATION_KEY).distinct()
    tables = {
        "figures": provisional_figures(sites),
        "reports": reports.frame,
        "unmatched_reports": reports.frame.join(
            site_keys, INSTALLATION_KEY, "left_anti"
        ),
        "missing_sites": sites.filter(_REPORT_MISSING).select(
            "installation_id", "country", "sector", TONNES
        ),
    }
    with atomic_publish(spark, out_dir) as commit_dir:
        writes = [
            partial(write_parquet, df, f"{commit_dir}/{name}")
            for name, df in tables.items()
        ]
        return run_concurrently(spark, *writes)[0]
