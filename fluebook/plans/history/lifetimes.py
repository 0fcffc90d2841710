"""Survival analysis of sites: emitting lifetimes and exit reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when

from fluebook.functions.labels import first_match
from fluebook.functions.numbers import positive_or_null
from fluebook.operators.survival import build_life_table
from fluebook.plans.sites.profile import build_site_profiles
from fluebook.plans.sites.site_table import declared_first_year
from fluebook.scheme import YEAR
from fluebook.sources.inputs import read_snapshot


def build_sector_life_table(sites: DataFrame) -> DataFrame:
    """Build a life table per sector for the sites that ever emitted, by age in calendar years.

    Age 1 is a site's first emitting year, or its declared first year if earlier. A site is at risk only from its
    first through its last emitting year, since an earlier exit could not have been observed. Sites emitting in the
    current year are censored. Other exits are classified, in priority order, as permit revoked, opted out or
    unexplained.
    """
    exit_reasons = {
        "revoked": col("closed"),
        "excluded": col("last_excluded_year") > col("last_year"),
        "unexplained": lit(True),
    }
    origin_year = (
        least(positive_or_null(declared_first_year()), "first_year").cast("long") - 1
    )
    spells = sites.filter("first_year IS NOT NULL").select(
        "sector",
        (col("first_year") - origin_year).alias("first_age"),
        (col("last_year") - origin_year).alias("last_age"),
        when(col("last_year") < YEAR, first_match(exit_reasons)).alias("outcome"),
    )
    return build_life_table(spells, "sector", list(exit_reasons))


def site_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site survival per sector, with closure, opt-out and unexplained exit as competing risks."""
    register, yearly = read_snapshot(spark, data_dir)
    return build_sector_life_table(
        build_site_profiles(register, yearly.filter(col("period_year") <= YEAR))
    )
