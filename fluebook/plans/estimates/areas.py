"""Area-weighted population and GDP estimates for drawn areas, assuming a uniform distribution within each region.

The results are published separately, flagged as estimates and never included in the context document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from fluebook.functions.columns import aliased_columns
from fluebook.functions.rings import TOLERANCE
from fluebook.operators.concurrency import run_concurrently
from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.lineage import materialize
from fluebook.operators.overlay import (
    build_even_odd_boundaries,
    build_polygon_boundaries,
    compute_intersection_areas,
    compute_polygon_areas,
)
from fluebook.operators.polygons import aggregate_points_in_rings
from fluebook.plans.regions.shapes import extract_region_edges, parse_regions
from fluebook.plans.regions.statistics import parse_regional_statistics
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import GDP_YEAR, POPULATION_YEAR, YEAR
from fluebook.sources.commits import atomic_publish
from fluebook.sources.files import repartition_small_input
from fluebook.sources.inputs import read_inputs
from fluebook.sources.tables import write_parquet

METHOD_NOTE = (
    "Estimate: each region's figure is shared out by area, as if it were spread evenly."
)

# In square degrees. Smaller intersections come from shared borders or rounding errors.
MIN_INTERSECTION_AREA = 1e-9

_POPULATION = f"est_pop_{POPULATION_YEAR}"
_GDP = f"est_gdp_meur_{GDP_YEAR}"


def intersect_with_regions(area_boundaries: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return ``(area_id, nuts2, area_deg2, weight)`` per intersection; ``weight`` is the fraction of the region covered."""
    region_boundaries = materialize(
        build_polygon_boundaries(
            extract_region_edges(parse_regions(shapes), "code"), ["code", "part"]
        )
    )
    intersections = compute_intersection_areas(
        area_boundaries, "area_id", region_boundaries, "code"
    ).filter(col("area") > MIN_INTERSECTION_AREA)
    joined = lookup_join(
        intersections,
        compute_polygon_areas(region_boundaries, "code").withColumnRenamed(
            "area", "whole"
        ),
        ["code"],
    )
    weight_expr = f"if(area / whole > 1 - {TOLERANCE}, 1D, area / whole) AS weight"
    return joined.selectExpr(
        "area_id", "code AS nuts2", "area AS area_deg2", weight_expr
    )


def compute_area_estimates(
    areas: DataFrame,
    area_boundaries: DataFrame,
    intersections: DataFrame,
    statistics: DataFrame,
    emissions: DataFrame,
) -> DataFrame:
    """Compute each area's size, emissions, estimates and ratios.

    An estimate is null unless every intersecting region has a value for it.
    """
    weighted_sum = "if(count({0}) = count(weight), sum(weight * {0}), null)".format
    agg_exprs = {
        "area_deg2": "coalesce(max(area), 0)",
        "n_regions": "count(weight)",
        "covered_deg2": "coalesce(sum(area_deg2), 0)",
        TONNES: f"coalesce(max({TONNES}), 0)",
        _POPULATION: weighted_sum("population"),
        _GDP: weighted_sum("gdp_meur"),
    }
    enriched = lookup_join(intersections, statistics, ["nuts2"], "left")
    combined = union_by_name(
        [
            areas.select("area_id"),
            compute_polygon_areas(area_boundaries, "area_id"),
            enriched,
            emissions,
        ]
    )
    ratios = {
        "est_t_per_capita": try_divide(TONNES, _POPULATION),
        "est_t_per_meur": try_divide(TONNES, _GDP),
    }
    return (
        combined.groupBy("area_id").agg(*aliased_columns(agg_exprs)).withColumns(ratios)
    )


def drawn_area_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the population, GDP and emission intensities of every drawn area.

    Publishes ``estimates`` with a method note, and ``pieces`` with the underlying region intersections.
    """
    areas, shapes, stat_files = read_inputs(
        spark, data_dir, "drawn_areas", "region_shapes", "stat_files"
    )
    sites = load_sites(spark, data_dir, [YEAR]).select("lon", "lat", TONNES).dropna()

    def write_intersections(publish_dir: str) -> tuple[DataFrame, DataFrame]:
        area_boundaries = materialize(
            build_even_odd_boundaries(
                repartition_small_input(areas, "area_id"), "area_id"
            )
        )
        return area_boundaries, write_parquet(
            intersect_with_regions(area_boundaries, shapes), f"{publish_dir}/pieces"
        )

    with atomic_publish(spark, out_dir) as publish_dir:
        (area_boundaries, intersections), emissions = run_concurrently(
            spark,
            lambda: write_intersections(publish_dir),
            lambda: aggregate_points_in_rings(areas, "area_id", sites, {TONNES: F.sum}),
        )
        estimates = compute_area_estimates(
            areas,
            area_boundaries,
            intersections,
            parse_regional_statistics(stat_files),
            emissions,
        )
        metadata_cols = {"is_estimate": lit(True), "method": lit(METHOD_NOTE)}
        return write_parquet(
            estimates.withColumns(metadata_cols), f"{publish_dir}/estimates"
        ).drop(*metadata_cols)
