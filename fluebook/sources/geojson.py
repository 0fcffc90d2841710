"""GeoJSON readers and writers for region, Point and MultiPolygon features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline
from pyspark.sql.types import StructType

from fluebook.functions.columns import evaluate_once

_FEATURE_COLLECTION_SCHEMA = """features array<struct<
    properties: struct<NUTS_ID: string, NAME_LATN: string, CNTR_CODE: string>, geometry: string>>"""

_MULTI_POLYGON_TYPE = "array<array<array<array<double>>>>"


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read one or more FeatureCollection files into one row per region, leaving the geometry as a JSON string."""
    features_df = spark.read.json(
        path, _FEATURE_COLLECTION_SCHEMA, multiLine=True, mode="FAILFAST"
    ).select(inline("features"))
    return features_df.selectExpr(
        "properties.NUTS_ID AS nuts_id",
        "properties.NAME_LATN AS name_latn",
        "properties.CNTR_CODE AS cntr_code",
        "geometry AS geometry_json",
    )


def with_polygons(df: DataFrame, geometry_col: str) -> DataFrame:
    """Replace a GeoJSON geometry column with ``polygons``, nested as polygon > ring > ``struct<lon, lat>``.

    A Polygon is treated as a single-part MultiPolygon. Other geometry types and malformed JSON yield null.
    """
    # The nesting depth of the coordinates depends on the geometry type, so read them as a string first.
    parsed_geometry = from_json(
        geometry_col, "type string, coordinates string, _corrupt_record string"
    )
    coordinates_json = expr("""CASE
        WHEN _outer._corrupt_record IS NOT NULL THEN null
        WHEN _outer.type = 'Polygon' THEN '[' || _outer.coordinates || ']'
        WHEN _outer.type = 'MultiPolygon' THEN _outer.coordinates
    END""")
    is_finite_position = (
        "abs(get(p, 0)) < double('inf') AND abs(get(p, 1)) < double('inf')"
    )
    polygons = expr(
        f"""CASE WHEN forall(flatten(flatten(_parts)), p -> {is_finite_position}) THEN
        transform(_parts, part -> transform(part, ring -> transform(ring, p -> struct(p[0] AS lon, p[1] AS lat))))
    END"""
    )
    return (
        df.withColumn("_outer", evaluate_once(parsed_geometry))
        .withColumn(
            "_parts", evaluate_once(from_json(coordinates_json, _MULTI_POLYGON_TYPE))
        )
        .withColumn("polygons", evaluate_once(polygons))
        .drop(geometry_col, "_outer", "_parts")
    )


def write_points(points_df: DataFrame, path: str, property_cols: Sequence[str]) -> None:
    """Write rows with ``id``, ``lon`` and ``lat`` as newline-delimited Point features."""
    features_df = points_df.selectExpr(
        "'Feature' AS type",
        "id",
        "struct('Point' AS type, array(lon, lat) AS coordinates) AS geometry",
        f"struct({', '.join(property_cols)}) AS properties",
    )
    features_df.write.json(path, ignoreNullFields=False)


def read_points(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read the Point features written by :func:`write_points`."""
    schema = f"id string, geometry struct<coordinates: array<double>>, properties {properties_schema.simpleString()}"
    features_df = spark.read.json(path, schema, mode="FAILFAST")
    return features_df.selectExpr(
        "id",
        "geometry.coordinates[0] AS lon",
        "geometry.coordinates[1] AS lat",
        "properties.*",
    )


def write_multi_polygons(polygons_df: DataFrame, path: str) -> None:
    """Write rows with ``polygons`` as newline-delimited MultiPolygon features. Other columns become properties."""
    coordinates = "transform(polygons, part -> transform(part, ring -> transform(ring, p -> array(p.lon, p.lat))))"
    features_df = polygons_df.selectExpr(
        "'Feature' AS type",
        f"struct({', '.join(polygons_df.drop('polygons').columns)}) AS properties",
        f"struct('MultiPolygon' AS type, {coordinates} AS coordinates) AS geometry",
    )
    features_df.write.json(path, ignoreNullFields=False)


def read_multi_polygons(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read the MultiPolygon features written by :func:`write_multi_polygons`."""
    features_df = spark.read.json(
        path,
        f"properties {properties_schema.simpleString()}, geometry string",
        mode="FAILFAST",
    )
    return with_polygons(features_df.select("properties.*", "geometry"), "geometry")
