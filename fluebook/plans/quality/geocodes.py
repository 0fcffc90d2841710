"""Detect invalid coordinates and suggest corrections without modifying the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fluebook.functions.globe import is_valid_coordinate
from fluebook.functions.labels import first_match, to_registry_country_code
from fluebook.operators.joins import lookup_join
from fluebook.plans.regions.assignment import with_region
from fluebook.plans.regions.shapes import get_region_names
from fluebook.plans.sites.profile import (
    get_geocoded_sites,
    get_stationary_installations,
)
from fluebook.sources.inputs import read_inputs

# Latitude and longitude expressions that correct common data entry errors.
COORDINATE_REPAIRS = {
    "swap": ("lon", "lat"),
    "negate_lat": ("-lat", "lon"),
    "negate_lon": ("lat", "-lon"),
}


def find_geocode_errors(register: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the first matching coordinate issue for each stationary installation that has one."""
    points = get_stationary_installations(register).select(
        "installation_id", "country", "lat", "lon"
    )
    mapped_countries = (
        _get_region_countries(shapes)
        .selectExpr("region_country AS country", "true AS country_is_mapped")
        .distinct()
    )
    enriched_points = lookup_join(
        _with_region_country(points, shapes), mapped_countries, ["country"], "left"
    )
    issue_conditions = {
        "unreadable": expr("lat IS NULL OR lon IS NULL"),
        "off_globe": ~is_valid_coordinate(),
        "zero": expr("lat = 0 OR lon = 0"),
        "wrong_country": expr("region_country != country"),
        "no_region": expr("nuts2 IS NULL AND country_is_mapped"),
    }
    invalid_points = enriched_points.withColumn(
        "issue", first_match(issue_conditions)
    ).filter("issue IS NOT NULL")
    return invalid_points.selectExpr(
        "installation_id",
        "country",
        "issue",
        "lat",
        "lon",
        "if(issue = 'wrong_country', nuts2, null) AS found_region",
    )


def suggest_geocode_repairs(sites: DataFrame, shapes: DataFrame) -> DataFrame:
    """For sites that match no region of their own country, return each repair that would produce a match."""
    variants = {"as_given": ("lat", "lon"), **COORDINATE_REPAIRS}
    stack_args = ", ".join(
        f"'{repair}', {lat}, {lon}" for repair, (lat, lon) in variants.items()
    )
    candidates = sites.selectExpr(
        "installation_id",
        "country",
        f"stack({len(variants)}, {stack_args}) AS (repair, lat, lon)",
    )
    country_matches = _with_region_country(candidates, shapes).filter(
        "region_country = country"
    )
    is_original_valid = expr(
        "bool_or(repair = 'as_given') OVER (PARTITION BY installation_id)"
    )
    suggestions = country_matches.withColumn("is_sound", is_original_valid).filter(
        "NOT is_sound"
    )
    return suggestions.select(
        "installation_id", "country", "repair", "lat", "lon", "nuts2"
    )


def geocode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geocoding errors that would otherwise only be noticed by inspecting the map."""
    return find_geocode_errors(
        *read_inputs(spark, data_dir, "installations", "region_shapes")
    )


def geocode_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest swapped or negated coordinates that move a misplaced site into its own country."""
    register, shapes = read_inputs(spark, data_dir, "installations", "region_shapes")
    return suggest_geocode_repairs(get_geocoded_sites(register), shapes)


def _get_region_countries(shapes: DataFrame) -> DataFrame:
    return get_region_names(shapes).select(
        "nuts2", to_registry_country_code("country").alias("region_country")
    )


def _with_region_country(points: DataFrame, shapes: DataFrame) -> DataFrame:
    return lookup_join(
        with_region(points, shapes), _get_region_countries(shapes), ["nuts2"], "left"
    )
