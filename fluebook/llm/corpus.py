"""Corpus table definitions, and the row key used to join per-document results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnull, struct, xxhash64

from fluebook.errors import InputError
from fluebook.sources.files import exists, repartition_small_input
from fluebook.sources.inputs import missing_columns

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "document_edits": ("doc_id", "turn", "start", "n_deleted", "inserted"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read ``<name>.parquet``, selecting its required columns and any ``optional`` columns that are present."""
    path = f"{data_dir}/{name}.parquet"
    columns = COLUMNS[name]
    if not exists(spark, path):
        raise InputError(f"Missing input in {data_dir}: {name}")
    df = spark.read.parquet(path)
    if missing := missing_columns(df, columns):
        raise InputError(
            f"In {data_dir}: {name} lacks the columns {', '.join(missing)}"
        )
    return repartition_small_input(
        df.select(*columns, *[column for column in optional if column in df.columns]),
        columns[0],
    )


def row_key(*content_columns: str) -> Column:
    """Build a non-null join key that sorts by ``doc_id`` and hashes ``content_columns`` to distinguish duplicate ids."""
    digest = xxhash64(*content_columns, *[isnull(column) for column in content_columns])
    return struct(col("doc_id").alias("id"), digest.alias("digest"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
