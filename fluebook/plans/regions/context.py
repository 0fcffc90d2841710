"""Build the context document: reference statistics for normalizing regional and national emissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from fluebook.functions.columns import parse_exprs
from fluebook.operators.lineage import materialize
from fluebook.plans.quality.checks import reporting_failure
from fluebook.plans.regions.assignment import FALLBACK_METHOD, region_assignment
from fluebook.plans.regions.shapes import get_region_names
from fluebook.plans.regions.statistics import (
    GDP_FILE,
    INVENTORY_FILE,
    POPULATION_FILE,
    STATISTICS_FILES,
    parse_national_inventory,
    parse_regional_statistics,
    validate_stat_files,
)
from fluebook.plans.sites.profile import get_geocoded_sites
from fluebook.scheme import (
    GDP_YEAR,
    INVENTORY_YEAR,
    PHASEOUT_FACTORS,
    PHASEOUT_SECTORS,
    POPULATION_YEAR,
)
from fluebook.sources.attribution import get_source_attributions, read_manifest
from fluebook.sources.commits import atomic_publish
from fluebook.sources.documents import (
    as_mapping,
    as_object,
    assemble_document,
    write_document,
)
from fluebook.sources.inputs import read_inputs

_INPUT_TABLES = ("installations", "region_shapes", "stat_files")
_GDP = f"gdp_meur_{GDP_YEAR}"
_POPULATION = f"pop_{POPULATION_YEAR}"
_INVENTORY = f"ghg_mt_{INVENTORY_YEAR}"
_SOURCE_FILES = {
    _GDP: GDP_FILE,
    _POPULATION: POPULATION_FILE,
    _INVENTORY: INVENTORY_FILE,
}


def compute_region_usage(
    assignment: DataFrame, shapes: DataFrame, stat_files: DataFrame
) -> DataFrame:
    """Return site counts and statistics for each region with sites. Unassigned sites are grouped under a null region."""
    site_counts = assignment.groupBy("nuts2").agg(
        *parse_exprs(
            "count(*) AS n_sites",
            f"count_if(nuts2_method = '{FALLBACK_METHOD}') AS n_by_fallback",
        )
    )
    return site_counts.join(get_region_names(shapes), "nuts2", "left").join(
        parse_regional_statistics(stat_files), "nuts2", "left"
    )


def coverage(region_usage: DataFrame) -> DataFrame:
    """Return a single row with the assignment counts and the regions that have sites but lack statistics."""
    return region_usage.selectExpr(
        "coalesce(sum(n_sites), 0) AS installations",
        "coalesce(sum(n_sites) FILTER (WHERE nuts2 IS NOT NULL), 0) AS assigned",
        "coalesce(sum(n_by_fallback), 0) AS assigned_by_nearest",
        "count(nuts2) AS regions_in_use",
        "sort_array(collect_list(nuts2) FILTER (WHERE gdp_meur IS NULL)) AS regions_missing_gdp",
        "sort_array(collect_list(nuts2) FILTER (WHERE population IS NULL)) AS regions_missing_pop",
    )


def context_entries(region_usage: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per region with sites and one per country in the inventory."""
    regions = region_usage.filter("nuts2 IS NOT NULL").selectExpr(
        "'region' AS kind",
        "nuts2 AS code",
        "name",
        "country",
        f"gdp_meur AS {_GDP}",
        f"try_cast(round(population) AS bigint) AS {_POPULATION}",
    )
    countries = inventory.selectExpr(
        "'country' AS kind", "country AS code", f"inventory_mt AS {_INVENTORY}"
    )
    return regions.unionByName(countries, allowMissingColumns=True)


def context_document(
    region_usage: DataFrame, inventory: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Build a single-row document of entries keyed by code, coverage, sources, licences and the phase-out schedule.

    Its size depends on the number of regions and countries, not on the number of sites.
    """
    entries = context_entries(region_usage, inventory)
    attributions = get_source_attributions(
        manifest, ["region_shapes", *STATISTICS_FILES]
    )
    sections = {
        "coverage": as_object(coverage(region_usage)),
        "regions": as_mapping(
            entries.filter("kind = 'region'"),
            "code",
            struct("name", "country", _GDP, _POPULATION),
        ),
        "countries": as_mapping(
            entries.filter("kind = 'country'"), "code", struct(_INVENTORY)
        ),
        "attribution": as_mapping(
            attributions, "source", struct(*attributions.columns[1:])
        ),
    }
    factors = struct(
        *[lit(factor).alias(str(year)) for year, factor in PHASEOUT_FACTORS.items()]
    )
    metadata_cols = {
        "sources": struct(
            *[
                lit(file_name).alias(metric)
                for metric, file_name in _SOURCE_FILES.items()
            ]
        ),
        "phaseout": struct(
            lit(list(PHASEOUT_SECTORS)).alias("sectors"), factors.alias("factors")
        ),
    }
    return assemble_document(sections).withColumns(metadata_cols)


def write_context(
    region_usage: DataFrame,
    inventory: DataFrame,
    stat_files: DataFrame,
    manifest: DataFrame,
    path: str,
) -> None:
    """Write the context document. Fails without writing if a required statistics file is missing or invalid."""
    validate_stat_files(stat_files, STATISTICS_FILES)
    write_document(context_document(region_usage, inventory, manifest), path)


def build_context_document(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the statistics for regions with sites, the national inventories and the phase-out schedule.

    Returns one row per region and per country. An invalid statistics file is logged and blocks
    publication; the rows are then returned without its values.
    """
    register, shapes, stat_files = read_inputs(spark, data_dir, *_INPUT_TABLES)
    region_usage = materialize(
        compute_region_usage(
            region_assignment(get_geocoded_sites(register), shapes), shapes, stat_files
        )
    )
    inventory = materialize(parse_national_inventory(stat_files))
    with reporting_failure(spark), atomic_publish(spark, out_dir) as publish_dir:
        write_context(
            region_usage,
            inventory,
            stat_files,
            read_manifest(spark, data_dir),
            f"{publish_dir}/context",
        )
    return context_entries(region_usage, inventory)


def assignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sites were assigned a region, by which method, and which of those regions lack statistics."""
    register, shapes, stat_files = read_inputs(spark, data_dir, *_INPUT_TABLES)
    return coverage(
        compute_region_usage(
            region_assignment(get_geocoded_sites(register), shapes), shapes, stat_files
        )
    )
