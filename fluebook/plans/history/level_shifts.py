"""Change point detection for sustained shifts in site emissions, such as after a partial closure or an expansion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from fluebook.functions.columns import evaluate_once
from fluebook.functions.numbers import percent_change
from fluebook.operators.segmentation import with_segments
from fluebook.plans.sites.profile import load_sites
from fluebook.scheme import TRAJECTORY_YEARS

MIN_YEARS = 3
PENALTY = 0.5


def detect_level_shifts(
    sites: DataFrame, min_years: int = MIN_YEARS, penalty: float = PENALTY
) -> DataFrame:
    """Return one row per change point in the optimal segmentation of each site's emitting years.

    Segments contain at least ``min_years`` and are fitted to log tonnes, so detection is independent of site size.
    A change point must reduce the squared error by more than ``penalty``. Its ``year`` is the first year of the new
    segment, and segment levels are geometric means.
    """
    year_structs = ", ".join(
        f"struct({year} AS year, ln(tonnes_{year}) AS level)"
        for year in TRAJECTORY_YEARS
    )
    series = (
        sites.withColumn(
            "emitting",
            evaluate_once(
                expr(f"filter(array({year_structs}), y -> y.level IS NOT NULL)")
            ),
        )
        .filter(size("emitting") >= 2 * min_years)
        .selectExpr(
            "installation_id", "emitting.year AS years", "emitting.level AS levels"
        )
    )
    geometric_mean = "exp(aggregate(slice(levels, {0} + 1, {1}), 0D, (total, level) -> total + level) / {1})".format
    return (
        with_segments(series, "levels", min_years, penalty)
        .selectExpr(
            "*", "posexplode(slice(limits, 2, size(limits) - 2)) AS (number, cut)"
        )
        .selectExpr(
            "*",
            "cut - limits[number] AS n_before",
            "limits[number + 2] - cut AS n_after",
        )
        .selectExpr(
            "installation_id",
            "years[cut] AS year",
            "n_before",
            "n_after",
            f"{geometric_mean('cut - n_before', 'n_before')} AS before_t",
            f"{geometric_mean('cut', 'n_after')} AS after_t",
        )
        .withColumn("step_pct", percent_change("after_t", "before_t"))
    )


def site_level_shifts(
    spark: SparkSession,
    data_dir: str,
    min_years: int = MIN_YEARS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Find the years in which a site's emissions had a sustained level shift."""
    return detect_level_shifts(
        load_sites(spark, data_dir, TRAJECTORY_YEARS), min_years, penalty
    )
