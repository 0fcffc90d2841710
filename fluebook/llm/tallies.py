"""Distributed aggregation of n-gram counts.

There are nearly as many distinct n-grams as tokens, so one Spark row per n-gram would be several times the size
of the text. Instead, each task combines its counts map-side and shuffles them as compressed blocks, which the
reducer merges incrementally. Shards are assigned by the hash of the whole n-gram, so frequent words or contexts
do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluebook.llm.batches import map_batches, iter_runs, slice_batches, sanitize_text
from fluebook.llm.exchange import BLOCK_SCHEMA, Exchange, Rows
from fluebook.llm.hash_arrays import distinct, assign_shards
from fluebook.llm.words import hash_tuples

# The first byte of a block is its n-gram length, or this marker if the block is a stored shard's summary.
_SHARD_SUMMARY_MARKER = b"\0"

_ROWS_PER_MERGE = 600_000


@dataclass(frozen=True)
class NgramCounts:
    """Columnar n-gram counts: one array per token position in ``grams`` and one per summed metric in ``sums``."""

    grams: np.ndarray
    sums: np.ndarray

    def __len__(self) -> int:
        return self.grams.shape[1]


def count_texts(
    docs: DataFrame, count_fn: Callable[[pa.Array], NgramCounts], exchange: Exchange
) -> DataFrame:
    """Apply ``count_fn`` to each batch of texts and return shuffle blocks for :func:`reduce_shards`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Rows:
        return _emit_blocks(
            (count_fn(batch[0]) for batch in slice_batches(batches)), exchange, hop=0
        )

    return map_batches(
        docs.select(sanitize_text().alias("text")), count_partition, BLOCK_SCHEMA
    )


def reduce_shards(
    blocks: DataFrame,
    exchange: Exchange,
    finalize_fn: Callable[[int, NgramCounts], Rows],
) -> DataFrame:
    """Aggregate each shard in one task and pass its counts to ``finalize_fn``.

    ``finalize_fn`` emits a :func:`make_shard_summary` row and any further :func:`to_shuffle_blocks` rows.
    """

    def combine_and_forward(
        hop: int, address: int, received_blocks: Iterator[bytes]
    ) -> Rows:
        summaries = []
        yield from _emit_blocks(
            _iter_block_counts(received_blocks, summaries), exchange, hop
        )
        yield [[address] * len(summaries), summaries]

    def reduce_shard(shard: int, received_blocks: Iterator[bytes]) -> Rows:
        summaries = []
        for counts in merge_counts_bounded(
            _iter_block_counts(received_blocks, summaries), np.inf
        ):
            yield from finalize_fn(shard, counts)
        yield [[shard] * len(summaries), summaries]

    return exchange.deliver(blocks, combine_and_forward, reduce_shard, BLOCK_SCHEMA)


def to_shuffle_blocks(counts: NgramCounts, exchange: Exchange, hop: int = 0) -> list:
    """Partition ``counts`` by destination address for this hop and serialize each partition as a block."""
    addresses = exchange.addresses(
        assign_shards(hash_tuples(counts.grams), exchange.n_shards), hop
    )
    order = np.argsort(addresses << 32 | counts.grams[0] & 0xFFFFFFFF)
    indices_by_address = {
        address: order[start:end] for address, start, end in iter_runs(addresses[order])
    }
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _serialize_counts(
            counts.grams.take(indices, axis=1),
            counts.sums.take(indices, axis=1),
            compressor,
        )
        for indices in indices_by_address.values()
    ]
    return [list(indices_by_address), blocks]


def make_shard_summary(shard: int, table_index: int, metrics: Iterable[int]) -> list:
    """Build the summary row for a stored shard of a table. It passes through later shuffles unchanged."""
    return [
        [shard],
        [
            _SHARD_SUMMARY_MARKER
            + " ".join(map(str, [table_index, 1, *metrics])).encode()
        ],
    ]


def collect_shard_summaries(
    summaries: DataFrame, n_tables: int, n_metrics: int
) -> np.ndarray:
    """Run the job and clean up its shuffle files. Return one row per table: its shard count, then its metric totals."""
    parsed = summaries.selectExpr(
        "CAST(split(string(substr(block, 2)), ' ') AS array<long>) AS numbers"
    )
    metrics = parsed.selectExpr(
        "numbers[0] AS number", f"posexplode(slice(numbers, 2, {n_metrics + 1}))"
    )
    totals_rdd = metrics.groupBy("number", "pos").agg(F.sum("col")).rdd
    totals = np.zeros((n_tables, n_metrics + 1), np.int64)
    for table_index, metric_index, total in totals_rdd.collect():
        totals[table_index, metric_index] = total
    totals_rdd.cleanShuffleDependencies(blocking=False)
    return totals


def combine_counts(partial_counts: Sequence[NgramCounts]) -> NgramCounts:
    """Sum partial counts by n-gram."""
    grams = np.hstack([counts.grams for counts in partial_counts])
    positions, codes = distinct(hash_tuples(grams))
    sums = np.zeros((len(partial_counts[0].sums), len(positions)), np.int64)
    for metric_index, total in enumerate(sums):
        np.add.at(
            total,
            codes,
            np.concatenate([counts.sums[metric_index] for counts in partial_counts]),
        )
    return NgramCounts(grams.take(positions, axis=1), sums)


def merge_counts_bounded(
    partial_counts: Iterable[NgramCounts], max_buffered: float
) -> Iterator[NgramCounts]:
    """Merge counts incrementally, flushing whenever the merged result exceeds ``max_buffered`` n-grams."""
    buffer, n_unmerged = [], 0
    for counts in partial_counts:
        buffer.append(counts)
        n_unmerged += len(counts)
        if n_unmerged >= max(_ROWS_PER_MERGE, len(buffer[0])):
            buffer, n_unmerged = [combine_counts(buffer)], 0
            if len(buffer[0]) > max_buffered:
                yield buffer.pop()
    if buffer:
        buffer = [combine_counts(buffer)]
        yield buffer.pop()


def _emit_blocks(
    partial_counts: Iterable[NgramCounts], exchange: Exchange, hop: int
) -> Rows:
    return (
        to_shuffle_blocks(counts, exchange, hop)
        for counts in merge_counts_bounded(partial_counts, _ROWS_PER_MERGE * 2 // 3)
    )


def _iter_block_counts(
    blocks: Iterator[bytes], summaries: list[bytes]
) -> Iterator[NgramCounts]:
    """Lazily deserialize count blocks, appending any shard summaries to ``summaries``."""
    for block in blocks:
        if block.startswith(_SHARD_SUMMARY_MARKER):
            summaries.append(block)
        else:
            yield _deserialize_counts(block)


def _serialize_counts(
    grams: np.ndarray, sums: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress each column one byte plane at a time, delta-encoding the first and omitting leading zero bytes."""
    columns = np.vstack([np.diff(grams[0], prepend=0), grams[1:], sums]).view(np.uint64)
    widths = [
        (max_value.bit_length() + 7) // 8 for max_value in columns.max(axis=1).tolist()
    ]
    stream = compressor.compressobj(size=sum(widths) * columns.shape[1])
    chunks = [bytes([len(grams), len(columns), *widths])]
    for column, width in zip(columns, widths, strict=True):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def _deserialize_counts(block: bytes) -> NgramCounts:
    gram_length, n_columns = block[:2]
    widths = block[2 : 2 + n_columns]
    planes = np.frombuffer(
        zstandard.decompress(block[2 + n_columns :]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.zeros((n_columns, planes.shape[1], 8), np.uint8)
    plane_indices = [
        (column_index, byte_index)
        for column_index, width in enumerate(widths)
        for byte_index in range(width)
    ]
    for (column_index, byte_index), plane in zip(plane_indices, planes, strict=True):
        columns[column_index, :, byte_index] = plane
    values = columns.view(np.int64)[:, :, 0]
    np.cumsum(values[0], out=values[0])
    return NgramCounts(values[:gram_length], values[gram_length:])
