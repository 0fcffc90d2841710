"""Site counts and emission totals: overall, by sector, by country and by status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from fluebook.functions.labels import sector_display_label
from fluebook.functions.numbers import percent, round_half_away_from_zero
from fluebook.plans.reports.breakdown import ReportSpec
from fluebook.plans.sites.figures import n_emitting, total_mt
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import PREVIOUS_YEAR, YEAR

_MT_COLUMN = f"mt_{YEAR}"


def totals() -> ReportSpec:
    """Build the spec for one row counting all sites, those that ever emitted and current emitters, with total megatonnes."""
    counts = {
        "installations": "count(*)",
        "with_any_reported_emission": "count(last_year)",
    }
    return ReportSpec(
        {**counts, f"emitting_{YEAR}": n_emitting(), _MT_COLUMN: total_mt(TONNES)}
    )


def sector_shares() -> ReportSpec:
    """Build the spec for each sector's site count, megatonnes and shares of the totals, highest emissions first."""
    metrics = {
        "n": "count(*)",
        f"n_{YEAR}": n_emitting(),
        _MT_COLUMN: total_mt(TONNES),
        f"mt_{PREVIOUS_YEAR}": total_mt(f"tonnes_{PREVIOUS_YEAR}"),
        "tonnes": f"sum(double({TONNES}))",
    }
    numerators = {"pct_n": "n", "pct_mt": "tonnes"}
    shares = {
        name: round_half_away_from_zero(
            percent(column, F.sum(column).over(Window.partitionBy())), 1
        )
        for name, column in numerators.items()
    }
    sort_keys = [desc(_MT_COLUMN), "sector"]
    return ReportSpec(
        metrics,
        "sector",
        lambda df: df.withColumns(shares).drop("tonnes").orderBy(sort_keys),
    )


def compute_sector_extents(sites: DataFrame) -> DataFrame:
    """Compute each sector's site count, last reported megatonnes and bounding box, sorted by descending site count."""
    sector_stats = sites.groupBy(sector_display_label("sector").alias("sector")).agg(
        count("*").alias("n_installations"),
        count("last_year").alias("n_with_emissions"),
        total_mt("last_tonnes").alias("mt_co2_last_year"),
        round_half_away_from_zero(F.min("lat"), 2).alias("lat_min"),
        round_half_away_from_zero(F.max("lat"), 2).alias("lat_max"),
        round_half_away_from_zero(F.min("lon"), 2).alias("lon_min"),
        round_half_away_from_zero(F.max("lon"), 2).alias("lon_max"),
        expr("count_if(lat IS NULL OR lon IS NULL) AS n_null_coord"),
    )
    return sector_stats.orderBy(desc("n_installations"), "sector")


def leading_countries(k: int = 10) -> ReportSpec:
    """Build the spec for the top ``k`` countries, ranked by rounded megatonnes so that displayed ties sort alphabetically."""
    metrics = {"n": "count(*)", _MT_COLUMN: total_mt(TONNES)}
    return ReportSpec(
        metrics, "country", lambda df: df.orderBy(desc(_MT_COLUMN), "country").limit(k)
    )


def sites_by_status() -> ReportSpec:
    """Build the spec for site counts per status present in the data, most frequent first."""
    return ReportSpec(
        {"n": "count(*)"}, "status", lambda df: df.orderBy(desc("n"), "status")
    )


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites and emitters, and sum the current year's emissions."""
    return totals().of(load_sites(spark, data_dir))


def sector_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's site count, emissions in the last two years and shares of the totals."""
    return sector_shares().of(load_sites(spark, data_dir, [PREVIOUS_YEAR, YEAR]))


def sector_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sites by sector, with bounding boxes that expose bad geocodes."""
    return compute_sector_extents(load_sites(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the countries with the highest emissions."""
    return leading_countries(k).of(load_sites(spark, data_dir, [YEAR]))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites by status: reporting, closed, stopped or never reported."""
    return sites_by_status().of(load_sites(spark, data_dir))
