"""Read and parse JSON-stat, the sparse cube format published by statistical offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json

from fluebook.functions.columns import evaluate_once

# Read values as strings so that one non-numeric cell does not mark the whole file as corrupt.
_DOCUMENT_SCHEMA = """id array<string>, size array<bigint>, value map<string, string>, label string, _corrupt_record string,
    dimension struct<geo: struct<category: struct<index: map<string, string>>>, time: string>"""

_HAS_ONE_VALUE_PER_GEO = """try_element_at(id, -1) = 'time' AND size(id) = size(size)
    AND forall(zip_with(id, size, (name, n) -> name = 'geo' OR n = 1), fits -> fits)"""


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``*.json`` file in a directory as one row of ``file_name`` and ``json_text``."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    # Spark returns a URI-encoded file name. Escape plus signs so that url_decode does not turn them into spaces.
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    return files_df.selectExpr(file_name_expr, "value AS json_text")


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``title``, ``period``, ``positions`` and ``cells``, setting ``problem`` if it is invalid.

    ``problem`` is ``unreadable`` if the file is not a JSON-stat document, and ``wrong_shape`` unless it has
    one value per geo code: ``time`` must be the last dimension, and only ``geo`` may have multiple categories.
    """
    parsed_df = files_df.select(
        "file_name",
        evaluate_once(from_json("json_text", _DOCUMENT_SCHEMA)).alias("document"),
    )
    time_codes = "get_json_object(dimension.time, '$.category.index')"
    return parsed_df.select("file_name", "document.*").selectExpr(
        "file_name",
        "label AS title",
        f"coalesce(get(json_object_keys({time_codes}), 0), get_json_object({time_codes}, '$[0]')) AS period",
        "dimension.geo.category.index AS positions",
        "value AS cells",
        f"""CASE
            WHEN _corrupt_record IS NOT NULL OR id IS NULL OR size IS NULL OR value IS NULL
                OR dimension.geo.category.index IS NULL THEN 'unreadable'
            WHEN NOT coalesce({_HAS_ONE_VALUE_PER_GEO}, false) THEN 'wrong_shape'
        END AS problem""",
    )


def extract_document_values(documents_df: DataFrame) -> DataFrame:
    """Return ``(file_name, geo, period, value)`` for each geo code that has a cell in a valid document."""
    valid_df = documents_df.filter("problem IS NULL")
    geo_positions_df = valid_df.select(
        "file_name", "period", explode("positions").alias("geo", "position")
    )
    cells_df = valid_df.select("file_name", explode("cells").alias("position", "text"))
    return geo_positions_df.join(cells_df, ["file_name", "position"]).selectExpr(
        "file_name", "geo", "period", "try_cast(text AS double) AS value"
    )
