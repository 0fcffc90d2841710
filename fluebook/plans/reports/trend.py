"""Yearly emission totals for a fixed set of sites, whether or not they emit in every year.

The totals sum the reports as filed, without deduplication, so every duplicate row is counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fluebook.functions.columns import aliased_columns
from fluebook.functions.numbers import percent_change, round_half_away_from_zero
from fluebook.plans.reports.breakdown import ReportSpec
from fluebook.plans.sites.figures import total_mt
from fluebook.plans.sites.profile import (
    TONNES,
    clean_reports,
    get_geocoded_sites,
    unpivot_years,
    build_site_profiles,
)
from fluebook.scheme import TRAJECTORY_YEARS, YEAR
from fluebook.sources.inputs import read_snapshot
from fluebook.sources.schemas import INSTALLATION_KEY

_ROW_METRIC_EXPRS = {
    "filed_t": "tonnes",
    "n_emitting": "if(tonnes > 0, 1, 0)",
    "n_excluded": "if(excluded, 1, 0)",
}


def report_sum_expressions(years: Sequence[int] = TRAJECTORY_YEARS) -> dict[str, str]:
    """Return the SQL expressions that sum an installation's reports per metric and year, keyed by output column."""
    return {
        f"{name}_{y}": f"sum({sql}) FILTER (WHERE year = {y})"
        for name, sql in _ROW_METRIC_EXPRS.items()
        for y in years
    }


def series(
    installations: DataFrame, years: Sequence[int] = TRAJECTORY_YEARS
) -> DataFrame:
    """Aggregate the :func:`report_sum_expressions` columns into megatonnes, emitting reports and exclusions per reported year."""
    metrics = {
        "mt": total_mt("filed_t", 0),
        "n_emitting": "sum(n_emitting)",
        "n_excluded": "sum(n_excluded)",
    }
    reported_years = installations.select(
        unpivot_years(years, *_ROW_METRIC_EXPRS)
    ).filter("n_emitting IS NOT NULL")
    return reported_years.groupBy("year").agg(*aliased_columns(metrics)).orderBy("year")


def emissions_trend(start_year: int = TRAJECTORY_YEARS[0]) -> ReportSpec:
    """Build the spec for whole megatonnes in ``start_year`` and the current year, and the change between the rounded totals.

    The sites must have the :func:`report_sum_expressions` columns for ``start_year``. The current year uses
    one value per site, so that it matches the headline total.
    """
    start_column = f"mt_{start_year}"
    end_column = f"mt_{YEAR}"
    metrics = {
        start_column: total_mt(f"filed_t_{start_year}", 0),
        end_column: total_mt(TONNES, 0),
    }
    change_pct = percent_change(end_column, start_column)
    return ReportSpec(
        metrics,
        finish=lambda df: df.withColumn(
            f"pct_{start_year}_{YEAR}", round_half_away_from_zero(change_pct, 1)
        ),
    )


def yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total emissions, emitters and exclusions for each year."""
    register, yearly_reports = read_snapshot(spark, data_dir)
    # Pre-aggregate so that the join with the sites has one wide row per installation instead of one row per report.
    installation_sums = (
        clean_reports(yearly_reports, TRAJECTORY_YEARS)
        .groupBy(INSTALLATION_KEY)
        .agg(*aliased_columns(report_sum_expressions()))
    )
    return series(
        installation_sums.join(
            get_geocoded_sites(register).select(INSTALLATION_KEY).distinct(),
            INSTALLATION_KEY,
        )
    )


def long_run_trend(
    spark: SparkSession, data_dir: str, start_year: int = TRAJECTORY_YEARS[0]
) -> DataFrame:
    """Compute the change in total emissions from ``start_year`` to the current year."""
    return emissions_trend(start_year).of(
        build_site_profiles(
            *read_snapshot(spark, data_dir),
            [start_year, YEAR],
            aliased_columns(report_sum_expressions([start_year])),
        )
    )
