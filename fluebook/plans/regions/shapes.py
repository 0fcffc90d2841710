"""Parse region geometries into typed polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline, posexplode

from fluebook.functions.rings import ring_area_sql, oriented_edges
from fluebook.sources.commits import atomic_publish
from fluebook.sources.files import repartition_small_input
from fluebook.sources.geojson import with_polygons
from fluebook.sources.inputs import read_input
from fluebook.sources.tables import write_parquet


def get_region_names(shapes: DataFrame) -> DataFrame:
    """Return ``(nuts2, name, country)`` for each region, using the statistical office's country codes."""
    return shapes.selectExpr(
        "nuts_id AS nuts2", "name_latn AS name", "cntr_code AS country"
    )


def parse_regions(shapes: DataFrame) -> DataFrame:
    """Return ``(code, name, country, polygons)``, normalizing Polygons and MultiPolygons to the same schema."""
    regions = shapes.selectExpr(
        "nuts_id AS code", "name_latn AS name", "cntr_code AS country", "geometry_json"
    )
    return with_polygons(repartition_small_input(regions, "code"), "geometry_json")


def extract_region_rings(regions: DataFrame) -> DataFrame:
    """Return ``(code, part, ring)`` for every exterior ring and hole of the parsed regions."""
    parts = regions.select("code", posexplode("polygons").alias("part", "rings"))
    return parts.select("code", "part", explode("rings").alias("ring"))


def extract_region_edges(regions: DataFrame, key: str) -> DataFrame:
    """Return ``(key, part, x1, y1, x2, y2)`` for every edge of the parsed regions, oriented with the interior on the left."""
    parts = regions.select(key, posexplode("polygons").alias("part", "rings"))
    rings = parts.select(key, "part", posexplode("rings").alias("number", "ring"))
    return rings.select(
        key, "part", inline(oriented_edges("ring", counterclockwise="number = 0"))
    )


def region_measures(regions: DataFrame) -> DataFrame:
    """Compute the geometry counts, bounding box and planar area of parsed regions; all null if unparseable."""
    return compute_polygon_metrics(regions, "code", "name", "country")


def compute_polygon_metrics(geometries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` followed by the geometry counts, bounding box and planar area of ``polygons``."""
    signed_area_sql = f"if(i = 0, 1, -1) * {ring_area_sql('ring')}"
    areas_sql = f"flatten(transform(polygons, part -> transform(part, (ring, i) -> {signed_area_sql})))"
    return geometries.selectExpr(
        "*", "flatten(flatten(polygons)) AS positions"
    ).selectExpr(
        *passthrough_cols,
        "array_size(polygons) AS n_polygons",
        "aggregate(polygons, 0, (holes, part) -> holes + greatest(size(part) - 1, 0)) AS n_holes",
        "array_size(positions) AS n_positions",
        "array_min(positions.lon) AS lon_min",
        "array_max(positions.lon) AS lon_max",
        "array_min(positions.lat) AS lat_min",
        "array_max(positions.lat) AS lat_max",
        f"aggregate({areas_sql}, 0D, (total, area) -> total + area) AS area_deg2",
    )


def load_region_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write GeoJSON regions to Parquet as typed polygons and return the bounding box and size of each."""
    regions = parse_regions(read_input(spark, data_dir, "region_shapes"))
    with atomic_publish(spark, out_dir) as publish_dir:
        return region_measures(write_parquet(regions, f"{publish_dir}/regions"))
