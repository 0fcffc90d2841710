"""Compare current emissions with each site's baseline. Sites missing either value are excluded from both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from fluebook.functions.numbers import (
    to_megatonnes,
    percent,
    percent_change,
    round_half_away_from_zero,
)
from fluebook.operators.ranking import with_row_number
from fluebook.plans.reports.breakdown import ReportSpec
from fluebook.plans.sites.figures import (
    like_for_like_change,
    like_for_like_sums,
    total_mt,
)
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import CHANGE_YEARS, HARD_TO_ABATE_SECTORS, YEAR


def compute_overall_change(sites: DataFrame, threshold: int = 10) -> DataFrame:
    """Return one row with the aggregate and median change and the shares of sites up or down by at least ``threshold`` percent.

    The median is exact. It is computed from the middle ranks because Spark's built-in median holds all values in one task.
    """
    comparable_sites = sites.filter("change IS NOT NULL").select(
        "installation_id", TONNES, "baseline", "change"
    )
    ranked = with_row_number(
        comparable_sites, ["change", "installation_id"], "place", totals={"n": lit(1)}
    )
    median = expr("avg(change) FILTER (WHERE place IN ((n + 1) div 2, n div 2 + 1))")
    n_sites = count("*")
    return ranked.agg(
        n_sites.alias("installations"),
        round_half_away_from_zero(like_for_like_change(), 1).alias("aggregate_pct"),
        round_half_away_from_zero(median, 1).alias("median_pct"),
        round_half_away_from_zero(
            percent(expr(f"count_if(change <= -{threshold})"), n_sites), 1
        ).alias(f"pct_down_{threshold}"),
        round_half_away_from_zero(
            percent(expr(f"count_if(change >= {threshold})"), n_sites), 1
        ).alias(f"pct_up_{threshold}"),
    )


def sector_changes() -> ReportSpec:
    """Build the spec for like-for-like baseline and current megatonnes per sector, largest decrease first."""
    current, baseline = like_for_like_sums()
    metrics = {
        "n": "count(change)",
        "base_mt": to_megatonnes(baseline, 1),
        f"mt_{YEAR}": to_megatonnes(current, 1),
        "chg_pct": round_half_away_from_zero(like_for_like_change(), 1),
        "delta_mt": to_megatonnes(current - baseline, 1),
    }
    return ReportSpec(
        metrics, "sector", lambda df: df.filter("n > 0").orderBy("delta_mt", "sector")
    )


def sector_group_change(sectors: Sequence[str] = HARD_TO_ABATE_SECTORS) -> ReportSpec:
    """Build the spec for one row combining several sectors. The change is computed from the rounded totals."""
    in_group = col("sector").isin(*sectors)
    is_comparable = in_group & isnotnull("change")
    metrics = {
        "installations": count_if(in_group),
        f"mt_{YEAR}": total_mt(when(in_group, col(TONNES))),
        "base_mt_same_sites": total_mt(when(is_comparable, col("baseline"))),
        f"mt_{YEAR}_same_sites": total_mt(when(is_comparable, col(TONNES))),
    }
    change_pct = round_half_away_from_zero(
        percent_change(f"mt_{YEAR}_same_sites", "base_mt_same_sites"), 1
    )
    return ReportSpec(
        metrics, finish=lambda df: df.withColumn("chg_pct_same_sites", change_pct)
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the sites' emissions compare with their own baselines."""
    return compute_overall_change(load_sites(spark, data_dir, CHANGE_YEARS))


def change_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's change in emissions from the baseline, largest decrease first."""
    return sector_changes().of(load_sites(spark, data_dir, CHANGE_YEARS))


def hard_to_abate_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the combined emissions of cement, metals and refineries with their baseline."""
    return sector_group_change().of(load_sites(spark, data_dir, CHANGE_YEARS))
