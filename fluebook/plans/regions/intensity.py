"""Emissions relative to regional population, regional GDP and national greenhouse gas inventories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from fluebook.functions.labels import first_match
from fluebook.functions.numbers import (
    percent_change,
    positive_or_null,
    percent_change_if_positive,
)
from fluebook.plans.regions.assignment import with_region
from fluebook.plans.regions.shapes import get_region_names
from fluebook.plans.regions.statistics import (
    indicators,
    parse_national_inventory,
    parse_regional_statistics,
)
from fluebook.plans.sites.figures import total
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import GDP_YEAR, INVENTORY_YEAR, TRAJECTORY_YEARS, YEAR
from fluebook.sources.inputs import read_input, read_inputs

INVENTORY_TONNES = f"tonnes_{INVENTORY_YEAR}"

PER_CAPITA_SQL = f"try_divide({TONNES}, population) AS t_per_capita"
PER_GDP_SQL = f"try_divide({TONNES}, gdp_meur) AS t_per_meur"
INVENTORY_SHARE_SQL = f"try_divide(100D * {INVENTORY_TONNES} / 1e6, inventory_mt)"


def compute_intensities(
    sites_with_region: DataFrame, shapes: DataFrame, stat_files: DataFrame
) -> DataFrame:
    """Compute tonnes per capita and per million euros of GDP for each region with sites."""
    region_totals = sites_with_region.groupBy("nuts2").agg(
        count("*").alias("n_sites"), total(TONNES).alias(TONNES)
    )
    enriched_totals = region_totals.join(get_region_names(shapes), "nuts2").join(
        parse_regional_statistics(stat_files), "nuts2", "left"
    )
    return enriched_totals.selectExpr(
        "nuts2", "name", "country", "n_sites", TONNES, PER_CAPITA_SQL, PER_GDP_SQL
    )


def compute_inventory_shares(sites: DataFrame, stat_files: DataFrame) -> DataFrame:
    """Compute site emissions as a share of each national inventory, using the inventory year for both."""
    return (
        sites.groupBy("country")
        .agg(total(INVENTORY_TONNES).alias(INVENTORY_TONNES))
        .join(parse_national_inventory(stat_files), "country", "left")
        .withColumn("share_pct", expr(INVENTORY_SHARE_SQL))
    )


def compute_decoupling(
    sites_with_region: DataFrame, stat_files: DataFrame, start: int, end: int
) -> DataFrame:
    """Compare each region's change in emissions with its change in GDP.

    Decoupling is ``absolute`` if emissions fell while GDP grew, and ``relative`` if they grew more slowly than
    GDP. The start-year emissions of sites closed during the period show how much of a reduction is due to closures.
    """
    start_col = f"tonnes_{start}"
    end_col = f"tonnes_{end}"
    closed_site_tonnes = when(
        col("revoked_year").between(start, end), positive_or_null(start_col)
    )
    region_totals = (
        sites_with_region.filter("nuts2 IS NOT NULL")
        .groupBy("nuts2")
        .agg(
            total(positive_or_null(start_col)).alias(start_col),
            total(positive_or_null(end_col)).alias(end_col),
            total(closed_site_tonnes).alias(f"closed_{start}_t"),
        )
        .withColumn("emissions_pct", percent_change(end_col, start_col))
    )
    gdp = indicators(
        stat_files, gdp_before=f"gdp_{start}.json", gdp_after=f"gdp_{end}.json"
    )
    gdp_growth = gdp.select(
        col("geo").alias("nuts2"),
        percent_change_if_positive("gdp_after", "gdp_before").alias("gdp_pct"),
    )
    decoupling_conditions = {
        "unknown": expr("emissions_pct IS NULL OR gdp_pct IS NULL"),
        "no_growth": expr("gdp_pct <= 0"),
        "absolute": expr("emissions_pct < 0"),
        "relative": expr("emissions_pct < gdp_pct"),
    }
    return region_totals.join(gdp_growth, "nuts2", "left").withColumn(
        "verdict", first_match(decoupling_conditions, "coupled")
    )


def regional_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's industrial emissions relative to its population and GDP."""
    shapes, stat_files = read_inputs(spark, data_dir, "region_shapes", "stat_files")
    return compute_intensities(
        with_region(load_sites(spark, data_dir, [YEAR]), shapes), shapes, stat_files
    )


def national_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each country's greenhouse gas inventory emitted by its sites."""
    return compute_inventory_shares(
        load_sites(spark, data_dir, [INVENTORY_YEAR]),
        read_input(spark, data_dir, "stat_files"),
    )


def regional_decoupling(
    spark: SparkSession,
    data_dir: str,
    start: int = TRAJECTORY_YEARS[0],
    end: int = GDP_YEAR,
) -> DataFrame:
    """Report which regions reduced industrial emissions while their GDP grew."""
    shapes, stat_files = read_inputs(spark, data_dir, "region_shapes", "stat_files")
    return compute_decoupling(
        with_region(load_sites(spark, data_dir, [start, end]), shapes),
        stat_files,
        start,
        end,
    )
