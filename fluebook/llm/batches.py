"""Helpers for running vectorised code over texts in size-bounded slices of Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 20

# Added to each row's size so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 128


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``slice_bytes`` plus one full text. The text must be the last column."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for _, start, end in iter_runs(np.cumsum(row_sizes) // slice_bytes):
            yield batch.slice(start, end - start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield ``(value, start, end)`` for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
            yield int(values[start]), start, end


def batch_to_dicts(batch: pa.RecordBatch) -> list[dict]:
    """Convert rows to dicts. Lists and maps of non-null values convert in bulk; null lists and maps become empty."""
    names = batch.schema.names
    return [
        dict(zip(names, row, strict=True))
        for row in zip(*map(_column_to_pylist, batch.columns), strict=True)
    ]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns instead of record batches."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(map_partition, schema.toNullable())


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the texts, returning one row per input row: ``passthrough_cols``, then the computed columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch_slice in slice_batches(batches, slice_bytes):
            yield [*batch_slice.columns[:-1], *func(batch_slice.columns[-1])]

    texts = docs.select(*passthrough_cols, sanitize_text(column).alias("_text"))
    return map_batches(
        texts, process_batches, extend_schema(docs.select(*passthrough_cols), schema)
    )


def matrix_to_list_array(vectors: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1], vectors.ravel()
    )


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields in ``extra_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so their allocators would retain it through later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _column_to_pylist(column: pa.Array) -> list:
    if not pa.types.is_list(column.type) and not pa.types.is_map(column.type):
        return column.to_pylist()
    offsets = column.offsets.to_numpy()
    items = column.values[offsets[0] : offsets[-1]]
    ranges = pairwise((offsets - offsets[0]).tolist())
    if pa.types.is_map(column.type):
        entries = list(
            zip(
                *[
                    field.to_numpy(zero_copy_only=False).tolist()
                    for field in items.flatten()
                ],
                strict=True,
            )
        )
        return [dict(entries[start:end]) for start, end in ranges]
    elements = items.to_numpy(zero_copy_only=False).tolist()
    return [elements[start:end] for start, end in ranges]
