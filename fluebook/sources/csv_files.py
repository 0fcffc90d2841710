"""Read and write spreadsheet-compatible CSV (RFC 4180), preserving text exactly and amounts to the tonne."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from fluebook.functions.columns import ColumnOrName, as_column
from fluebook.sources.files import exists

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless ``nullValue`` is set to something else.
_UNUSED_SENTINEL = "\u0000\u0000"

# Possessive quantifiers let lines of any length match without backtracking.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header in the current row order, formatting small doubles as decimals with 6 places."""
    select_exprs = [
        (
            f"if(abs(`{f.name}`) < 0.001, string(CAST(`{f.name}` AS decimal(7, 6))), string(`{f.name}`)) AS `{f.name}`"
            if isinstance(f.dataType, DoubleType)
            else f"`{f.name}`"
        )
        for f in df.schema
    ]
    df.selectExpr(*select_exprs).write.partitionBy(*partition_by).csv(
        path, **_CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV written by :func:`write_csv`. Without a schema, all columns are strings."""
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": _UNUSED_SENTINEL,
        "mode": "FAILFAST",
    }
    return spark.read.csv(path, schema, **_CSV_OPTIONS, **options)


def read_optional_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Like :func:`read_csv`, but return an empty DataFrame if the file is missing."""
    return (
        read_csv(spark, path, schema)
        if exists(spark, path)
        else spark.createDataFrame([], schema)
    )


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read one record per line as string columns named by the header.

    Part files with mismatched headers raise an error instead of being matched by position.
    """
    return spark.read.csv(path, enforceSchema=False, **_CSV_OPTIONS)


def split_text_lines(text: ColumnOrName) -> Column:
    """Split file contents into lines, stripping any byte-order mark. Null input yields one empty line."""
    return split(
        regexp_replace(coalesce(text, lit("")), "\\A\N{BYTE ORDER MARK}", ""), "\r?\n"
    )


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquoted(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    field = as_column(field)
    unescaped = replace(
        substring(field, lit(2), length(field) - 2), lit('""'), lit('"')
    )
    return when(field.like('"%"'), unescaped).otherwise(field)
