"""Anomaly detection for site emission histories: reporting gaps and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fluebook.functions.columns import evaluate_once
from fluebook.functions.numbers import sorted_median
from fluebook.operators.joins import splittable_join
from fluebook.plans.sites.profile import get_geocoded_sites, build_histories
from fluebook.sources.inputs import read_snapshot
from fluebook.sources.schemas import INSTALLATION_KEY


def find_reporting_gaps(sites: DataFrame, yearly: DataFrame) -> DataFrame:
    """Return one row per run of years without emissions between two emitting years of a site."""
    histories = build_histories(
        yearly, tonnes="max(tonnes)", excluded="bool_or(excluded)"
    )
    gap_bounds = (
        histories.withColumn(
            "emitting", evaluate_once(expr("filter(history, h -> h.tonnes > 0)"))
        )
        .filter(
            "try_element_at(emitting, -1).year - get(emitting, 0).year >= size(emitting)"
        )
        .selectExpr("*", "posexplode(emitting) AS (position, before)")
        .selectExpr("*", "get(emitting, position + 1) AS after")
        .filter("after.year > before.year + 1")
        .selectExpr(
            "*",
            "filter(history, h -> h.year > before.year AND h.year < after.year) AS gap",
        )
    )
    gaps = gap_bounds.selectExpr(
        *INSTALLATION_KEY,
        "int(before.year + 1) AS gap_start",
        "int(after.year - 1) AS gap_end",
        "size(filter(gap, h -> h.tonnes = 0)) AS zero_years",
        "exists(gap, h -> h.excluded IS TRUE) AS any_excluded",
        "before.tonnes AS tonnes_before",
        "after.tonnes AS tonnes_after",
    )
    return _join_site_ids(gaps, sites)


def find_outliers(
    sites: DataFrame, yearly: DataFrame, factor: int = 20, min_years: int = 5
) -> DataFrame:
    """Return the emitting years whose tonnes are at least ``factor`` times above or below the site's median."""
    histories = build_histories(yearly, tonnes="max(tonnes)")
    medians = (
        histories.withColumn(
            "amounts",
            evaluate_once(expr("sort_array(filter(history.tonnes, t -> t > 0))")),
        )
        .filter(f"size(amounts) >= {min_years}")
        .select(
            *INSTALLATION_KEY, sorted_median("amounts").alias("median_t"), "history"
        )
    )
    outliers = medians.selectExpr("*", "inline(history)").filter(
        f"tonnes > 0 AND (tonnes >= {factor} * median_t OR {factor}D * tonnes <= median_t)"
    )
    output_exprs = (
        "tonnes",
        "median_t",
        "tonnes / median_t AS ratio",
        "if(tonnes > median_t, 'high', 'low') AS direction",
    )
    return _join_site_ids(
        outliers.selectExpr(*INSTALLATION_KEY, "int(year) AS year", *output_exprs),
        sites,
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps after which a site resumed emitting, so they are not mistaken for closures."""
    register, yearly = read_snapshot(spark, data_dir)
    return find_reporting_gaps(get_geocoded_sites(register), yearly)


def emission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag yearly values far from a site's median, such as those reported in the wrong unit."""
    register, yearly = read_snapshot(spark, data_dir)
    return find_outliers(get_geocoded_sites(register), yearly)


def _join_site_ids(anomalies: DataFrame, sites: DataFrame) -> DataFrame:
    site_ids = sites.select(*INSTALLATION_KEY, "installation_id")
    return splittable_join(site_ids, anomalies, INSTALLATION_KEY).drop(
        *INSTALLATION_KEY
    )
