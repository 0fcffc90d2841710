"""Dissolve region polygons into country outlines for map extents and shading."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, count, expr

from fluebook.functions.labels import to_registry_country_code
from fluebook.functions.rings import ring_length_sql
from fluebook.operators.dissolve import dissolve_polygons
from fluebook.operators.lineage import materialize
from fluebook.plans.regions.shapes import (
    compute_polygon_metrics,
    extract_region_edges,
    parse_regions,
)
from fluebook.sources.commits import atomic_publish
from fluebook.sources.geojson import read_multi_polygons, write_multi_polygons
from fluebook.sources.inputs import read_input
from fluebook.sources.tables import write_parquet

log = logging.getLogger(__name__)


def country_outlines(regions: DataFrame) -> DataFrame:
    """Dissolve parsed regions into ``(country, n_regions, polygons)``, keyed by registry country code.

    Regions with unparseable geometry are skipped. Internal borders are removed, as are holes filled by
    regions of the same country. Islands, lakes and enclaves are preserved.
    """
    valid_regions = regions.filter("polygons IS NOT NULL").withColumn(
        "country", to_registry_country_code("country")
    )
    region_counts = valid_regions.groupBy("country").agg(count("*").alias("n_regions"))
    dissolved = region_counts.join(
        dissolve_polygons(extract_region_edges(valid_regions, "country"), "country"),
        "country",
        "left",
    )
    return dissolved.withColumn("polygons", coalesce("polygons", array()))


def compute_outline_metrics(outlines: DataFrame) -> DataFrame:
    """Compute each outline's polygon and hole counts, and its area, total ring length and bounding box in planar degrees."""
    boundary_length = expr(
        f"aggregate(flatten(polygons), 0D, (total, ring) -> total + {ring_length_sql('ring')})"
    )
    metrics = compute_polygon_metrics(
        outlines.withColumn("boundary_deg", boundary_length),
        "country",
        "n_regions",
        "boundary_deg",
    )
    count_cols = ("n_regions", "n_polygons", "n_holes")
    bbox_cols = ("lon_min", "lon_max", "lat_min", "lat_max")
    return metrics.select(
        "country", *count_cols, "area_deg2", "boundary_deg", *bbox_cols
    )


def build_country_outlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each country's outline as a GeoJSON feature and return metrics for the written output.

    Regions whose geometry cannot be parsed as a polygon are listed in ``regions_left_out``.
    """
    regions = materialize(parse_regions(read_input(spark, data_dir, "region_shapes")))
    outlines = country_outlines(regions)
    with atomic_publish(spark, out_dir) as publish_dir:
        write_multi_polygons(outlines, f"{publish_dir}/outlines")
        rejected_regions = write_parquet(
            regions.filter("polygons IS NULL").drop("polygons"),
            f"{publish_dir}/regions_left_out",
        )
    if not rejected_regions.isEmpty():
        log.warning(
            "Some regions have no readable polygon; they are listed in %s/regions_left_out",
            publish_dir,
        )
    return compute_outline_metrics(
        read_multi_polygons(
            spark, f"{publish_dir}/outlines", outlines.drop("polygons").schema
        )
    )
