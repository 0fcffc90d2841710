"""Operator portfolios and their exposure to the free allocation phase-out. Operator names are matched exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, when

from fluebook.functions.columns import aliased_columns
from fluebook.operators.ranking import with_row_number
from fluebook.plans.sites.figures import largest_site, like_for_like_change, total
from fluebook.plans.sites.profile import ALLOCATION, TONNES, load_sites
from fluebook.scheme import CHANGE_YEARS, PHASEOUT_FACTORS, PHASEOUT_SECTORS, YEAR


def aggregate_portfolios(sites: DataFrame) -> DataFrame:
    """Aggregate sites, countries, closures, emissions, allocation and change per operator, and rank by emissions."""
    aggregations = {
        "n_sites": count("*"),
        "n_countries": count_distinct("country"),
        "n_closed": count_if("closed"),
        TONNES: total(TONNES),
        "allocated_t": total(ALLOCATION),
        "chg_pct": like_for_like_change(),
        "largest_site": largest_site(),
    }
    holders = (
        _filter_sites_with_holder(sites)
        .groupBy("holder")
        .agg(*aliased_columns(aggregations))
    )
    return with_row_number(holders, [desc(TONNES), "holder"], "place")


def compute_phaseout_exposure(
    sites: DataFrame,
    covered_sectors: Sequence[str] = PHASEOUT_SECTORS,
    factors: Mapping[int, float] = PHASEOUT_FACTORS,
) -> DataFrame:
    """Compute lost allocation and the first shortfall year for operators with allocation in ``covered_sectors``.

    The year is computed with decimal arithmetic, so that rounding errors cannot turn an exact match into a shortfall.
    """
    is_covered = col("sector").isin(*covered_sectors)
    allocation = col(ALLOCATION)
    aggregations = {
        "covered_t": total(when(is_covered, allocation)),
        "other_t": total(when(~is_covered, allocation)),
        TONNES: total(TONNES),
    }
    loss_expr = " + ".join(
        f"covered_t * (1 - {factor}D)" for factor in factors.values()
    )
    schedule = sorted({YEAR: 1, **factors}.items())
    shortfall_cases = " ".join(
        f"WHEN other_t + covered_t * {factor}BD < {TONNES} THEN {year}"
        for year, factor in schedule
    )
    holders = (
        _filter_sites_with_holder(sites)
        .groupBy("holder")
        .agg(*aliased_columns(aggregations))
        .filter("covered_t > 0")
    )
    return holders.selectExpr(
        "*", f"{loss_expr} AS lost_t", f"CASE {shortfall_cases} END AS first_short_year"
    )


def operator_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each operator's sites, emissions, change in emissions and allocation."""
    return aggregate_portfolios(load_sites(spark, data_dir, CHANGE_YEARS))


def operator_phaseout_exposure(
    spark: SparkSession,
    data_dir: str,
    covered_sectors: Sequence[str] = PHASEOUT_SECTORS,
) -> DataFrame:
    """Report how much free allocation each operator loses in the phase-out, and its first shortfall year."""
    return compute_phaseout_exposure(
        load_sites(spark, data_dir, [YEAR]), covered_sectors
    )


def _filter_sites_with_holder(sites: DataFrame) -> DataFrame:
    return sites.filter("account_holder IS NOT NULL").withColumnRenamed(
        "account_holder", "holder"
    )
