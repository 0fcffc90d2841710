"""Materialised intermediate results that are computed once and survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fluebook.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_PATHS: ContextVar[list[str]] = ContextVar("scratch")


@dataclass(frozen=True)
class MaterializedTable:
    """A materialised DataFrame with its exact row count and estimated in-memory size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fluebook-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if not current_dir or urlsplit(checkpoint_dir).path not in current_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, deleted when the enclosing :func:`scratch_space` exits."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _SCRATCH_PATHS.get([]).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables and models this thread creates in the block. Write results before it exits."""
    token = _SCRATCH_PATHS.set(scratch_paths := [])
    try:
        yield
    finally:
        _SCRATCH_PATHS.reset(token)
        for path in scratch_paths:
            _delete_scratch_dirs(spark, path)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory. Select only the required columns first."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use instead of :func:`materialize` for iterative self-joins.

    A checkpoint retains the optimiser's size estimate, which each self-join raises to a power. After a dozen
    iterations it has millions of digits, and planning stalls. A Parquet table reports its actual size instead.
    """
    path = new_scratch_dir(frame.sparkSession, "table")
    frame.write.parquet(path, compression="zstd")
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _CHECKPOINT_PATHS[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables from :func:`materialize_as_table`. Materialise all downstream results first.

    Other DataFrames are ignored, so only directories created by this run are deleted.
    """
    for table in tables:
        if path := _CHECKPOINT_PATHS.pop(table, None):
            _delete_scratch_dirs(table.sparkSession, path)


def measure(frame: DataFrame) -> MaterializedTable:
    """Materialise a DataFrame, collecting its row count and estimated size in the same pass."""
    row_bytes = " + ".join(
        _estimate_bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    metric_exprs = F.expr("count(*) AS n_rows"), F.expr(
        f"coalesce(sum(8L + {row_bytes}), 0) AS n_bytes"
    )
    # Read the metrics from the query execution. An Observation object would wait for a listener event that a
    # busy application may drop, and leaves the session unserialisable, which breaks MLlib models.
    observed_df = frame.observe("size", *metric_exprs)
    materialized_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    return MaterializedTable(materialized_df, metrics.getLong(0), metrics.getLong(1))


def _delete_scratch_dirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size in a row: one 8-byte word plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(8 + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return (
            "(16 + "
            + " + ".join(
                _estimate_bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
            )
            + ")"
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _estimate_bytes_sql("item", data_type.elementType)
        if "item" not in item_bytes:
            return f"(24 + coalesce(bigint(array_size({expr})) * {item_bytes}, 0))"
        return f"(24 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_bytes}), 0))"
    if isinstance(data_type, MapType):
        key_bytes = _estimate_bytes_sql(
            f"map_keys({expr})", ArrayType(data_type.keyType)
        )
        return f"({key_bytes} + {_estimate_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))})"
    return "8"
