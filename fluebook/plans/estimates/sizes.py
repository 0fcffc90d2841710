"""Approximate size distribution and concentration of emitters per year, without a global sort."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, ln, percentile_approx

from fluebook.functions.columns import aliased_columns
from fluebook.plans.history.sector_years import ALL_LABELS
from fluebook.plans.sites.profile import load_sites, unpivot_years
from fluebook.scheme import SCHEME_YEARS, TRAJECTORY_YEARS

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_size_quantiles(
    sites: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of emitter tonnes per sector and year, and per year across all sectors.

    Each quantile is an observed value whose rank error is at most ``rank_error`` times the group size.
    """
    approx_quantiles = percentile_approx(
        "tonnes", list(quantiles.values()), round(1 / rank_error)
    )
    aggregated = (
        _explode_emitting_years(sites, TRAJECTORY_YEARS)
        .groupingSets([["sector", "year"], ["year"]], "sector", "year")
        .agg(count("*").alias("n"), approx_quantiles.alias("found"))
    )
    quantile_exprs = [
        f"double(found[{index}]) AS {name}" for index, name in enumerate(quantiles)
    ]
    return aggregated.selectExpr("sector", "year", "n", *quantile_exprs).fillna(
        ALL_LABELS
    )


def estimate_concentration(sites: DataFrame, bin_width: float = 0.005) -> DataFrame:
    """Estimate the emission share of the top 1% and 10% of emitters and the Gini coefficient, per year.

    Emitters are grouped into logarithmic bins of relative width ``bin_width`` (under ten thousand bins
    at the default) and treated as equal within a bin. For any input, the resulting error in each share
    (as a fraction) and in the coefficient is below ``bin_width``.
    """

    def top_share_expr(denominator: int) -> str:
        n_in_top = f"least(n, greatest((n_all + {denominator - 1}) div {denominator} - n_above, 0))"
        return f"least(100 * (sum({n_in_top} / n * tonnes) / sum(tonnes)), 100)"

    agg_exprs = {
        "n": "sum(n)",
        "tonnes": "sum(tonnes)",
        "top1_pct": top_share_expr(100),
        "top10_pct": top_share_expr(10),
        # Weight each emitter's tonnes by the number of smaller emitters minus the number of larger ones.
        "gini": "sum(double(tonnes) * (n_all - n - 2 * n_above)) / sum(n) / sum(tonnes)",
    }
    year_window = Window.partitionBy("year")
    return (
        _explode_emitting_years(sites, SCHEME_YEARS)
        .groupBy(
            "year", floor(ln("tonnes") / math.log1p(bin_width)).alias("size_class")
        )
        .agg(count("*").alias("n"), F.sum("tonnes").alias("tonnes"))
        .withColumn("n_all", F.sum("n").over(year_window))
        .withColumn(
            "n_above",
            F.sum("n").over(year_window.orderBy(desc("size_class"))) - col("n"),
        )
        .groupBy("year")
        .agg(*aliased_columns(agg_exprs))
    )


def approx_emission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size distribution of emitters for each sector and year."""
    return estimate_size_quantiles(load_sites(spark, data_dir, TRAJECTORY_YEARS))


def approx_concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the concentration of emissions for each year."""
    return estimate_concentration(load_sites(spark, data_dir, SCHEME_YEARS))


def _explode_emitting_years(sites: DataFrame, years: Iterable[int]) -> DataFrame:
    return sites.select("sector", unpivot_years(years, "tonnes")).filter("tonnes > 0")
