"""Build nested JSON documents from DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    inline,
    lit,
    map_from_entries,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fluebook.functions.columns import ColumnOrName
from fluebook.operators.joins import union_by_name
from fluebook.operators.lineage import materialize

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def as_object(single_row_df: DataFrame) -> DataFrame:
    """Convert a single-row DataFrame to a document section that serializes as a JSON object."""
    return single_row_df.select(struct("*"))


def as_list(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Collect a DataFrame of bounded size into a section that serializes as an ordered JSON array."""
    items_df = df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"),
        struct("*").alias("item"),
    )
    return items_df.select(expr("sort_array(collect_list(struct(place, item))).item"))


def as_mapping(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Collect a DataFrame of bounded size into a section that serializes as a JSON object with sorted keys."""
    return df.select(map_from_entries(sort_array(collect_list(struct(key, value)))))


def assemble_document(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the sections into a single row with one column per section."""
    sections_df = union_by_name(
        [section_df.toDF(name) for name, section_df in sections.items()]
    )
    return sections_df.selectExpr(
        *[f"any_value(`{name}`, true) AS `{name}`" for name in sections]
    )


def write_document(document_df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as one JSON document, including null fields."""
    document_df.coalesce(1).write.json(path, ignoreNullFields=False)


def write_long_document(
    document_df: DataFrame,
    array_name: str,
    items_df: DataFrame,
    order_by: str,
    path: str,
) -> None:
    """Write a single JSON file whose last field is an unbounded array, sorted by the numeric column ``order_by``.

    The array is never collected into one row. Its items are serialized in parallel, and only the
    serialized lines pass through the single task that writes the file.
    """
    row_json = to_json(struct("*"), _KEEP_NULLS_OPTIONS)
    serialized_df = materialize(
        items_df.select(
            col(order_by).cast("double").alias("place"), row_json.alias("text")
        )
    )
    is_first = col("place") == serialized_df.select(F.min("place")).scalar()

    body_df = serialized_df.withColumn(
        "text", concat(when(is_first, " ").otherwise(","), "text")
    )
    header_df = document_df.select(
        lit(-math.inf), regexp_replace(row_json, r"\}\z", f',"{array_name}":[')
    )
    footer_df = document_df.sparkSession.range(1, numPartitions=1).select(
        lit(math.inf), lit("]}")
    )
    lines_df = (
        body_df.union(header_df)
        .union(footer_df)
        .repartition(1)
        .sortWithinPartitions("place")
    )
    lines_df.select("text").write.text(path)


def read_long_document(
    spark: SparkSession, path: str, document_schema: StructType, item_schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read the single-row document and the array items written by :func:`write_long_document`."""
    lines_df = spark.read.text(path)

    def parse_lines(condition: str, json_expr: str, schema: StructType) -> DataFrame:
        return lines_df.filter(condition).select(
            inline(array(from_json(expr(json_expr), schema)))
        )

    document_df = parse_lines(
        "startswith(value, '{')", "value || ']}'", document_schema
    )
    items_df = parse_lines(
        "left(value, 1) IN (' ', ',')", "substr(value, 2)", item_schema
    )
    return document_df, items_df


def cells_sql(
    section: str, array_expr: str, fields: Iterable[StructField], item_expr: str = "''"
) -> str:
    """Build SQL that unpivots ``array_expr`` into an array of ``(section, item, field, number, label)`` structs.

    ``item_expr`` is a SQL expression that identifies each array element, available as ``entry``.
    String fields go into ``label`` and all other types into ``number``.
    """
    cell_exprs = []
    for field in fields:
        value_expr = f"entry.{field.name}"
        number, label = (
            ("null", value_expr)
            if isinstance(field.dataType, StringType)
            else (value_expr, "null")
        )
        cell_exprs.append(
            f"struct('{section}' AS section, {item_expr} AS item, '{field.name}' AS field, "
            f"double({number}) AS number, string({label}) AS label)"
        )
    return f"flatten(transform({array_expr}, entry -> array({', '.join(cell_exprs)})))"
