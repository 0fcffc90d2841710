"""Shuffle small records in compressed blocks, since one Spark row per record would be several times their size.

Each task buffers a batch of records and packs those with the same address into a block, using at most
``fan_out`` addresses. If there are more shards than that, an address covers a range of shards, and the receiving
task partitions the range further. This keeps block sizes stable and the block count proportional to the record count.
Short ranges are partitioned *in place*, by sorting within the task, to avoid a second shuffle doubling disk usage.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fluebook.llm.batches import map_batches, iter_runs
from fluebook.llm.byte_strings import flat, from_lengths

FAN_OUT_CONFIG_KEY = "spark.fluebook.blockFanOut"
BLOCK_SCHEMA = "address int, block binary"

_DEFAULT_FAN_OUT = 2048

# Spark tracks every pair of map and reduce tasks. Above this limit, a task processes several shards sequentially.
_MAX_TASKS = 65_536

# A range partitioned in place must fit in one task and be a small fraction of its core's total work.
_MAX_SHARDS_IN_PLACE = 32
_RANGES_PER_CORE = 16

Rows = Iterable[Sequence]


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle plan for ``n_shards`` shards. On each hop, an address covers ``strides[hop]`` shards."""

    n_shards: int
    strides: tuple[int, ...]
    ends_in_place: bool = False

    @classmethod
    def to(cls, spark: SparkSession, n_shards: int) -> "Exchange":
        """Create the plan with the fewest shuffles, each with roughly the same fan-out."""
        fan_out = max(2, int(spark.conf.get(FAN_OUT_CONFIG_KEY, str(_DEFAULT_FAN_OUT))))
        max_range_size = min(fan_out, _MAX_SHARDS_IN_PLACE)
        if fan_out < n_shards <= fan_out * max_range_size:
            n_ranges = min(
                fan_out, _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
            )
            return cls(
                n_shards,
                (min(math.ceil(n_shards / n_ranges), max_range_size), 1),
                ends_in_place=True,
            )
        n_hops = next(n for n in count(1) if fan_out**n >= n_shards)
        base = next(n for n in count(1) if n**n_hops >= n_shards)
        return cls(n_shards, tuple(base**power for power in reversed(range(n_hops))))

    def addresses(self, shards: np.ndarray, hop: int) -> np.ndarray:
        """Return this task's destination address for each shard. A range's senders are spread across its receivers."""
        stride = self.strides[hop]
        task_context = TaskContext.get()
        if self.ends_in_place:
            return shards // stride
        return (
            shards
            - shards % stride
            + (task_context.partitionId() if task_context else 0) % stride
        )

    def deliver(
        self,
        blocks: DataFrame,
        relay: Callable[[int, int, Iterator[bytes]], Rows],
        reduce_fn: Callable[[int, Iterator[bytes]], Rows],
        schema: str,
    ) -> DataFrame:
        """Stream blocks addressed for hop 0 to their shards, without holding them all in memory.

        ``relay(hop, address, blocks)`` readdresses them between hops, and ``reduce_fn(shard, blocks)`` produces the output.
        """
        for hop in range(1, len(self.strides)):
            blocks = _map_blocks_by_address(
                self._dealt(blocks, hop - 1), partial(relay, hop), BLOCK_SCHEMA
            )
        return _map_blocks_by_address(
            self._dealt(blocks, len(self.strides) - 1), reduce_fn, schema
        )

    def _dealt(self, blocks: DataFrame, hop: int) -> DataFrame:
        if not self.ends_in_place:
            return blocks.repartitionById(min(self.n_shards, _MAX_TASKS), "address")
        return (
            blocks
            if hop
            else blocks.repartitionById(
                math.ceil(self.n_shards / self.strides[0]), "address"
            )
        )


def shuffle_records(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    n_shards: int,
    reduce_fn: Callable[[Iterator[pa.RecordBatch]], Rows],
    schema: str,
) -> DataFrame:
    """Convert rows to record batches with ``map_fn``, shuffle them, and call ``reduce_fn`` once per shard.

    A record consists of its ``shard``, any number of 64-bit integers, then one byte string. Records from the same
    batch and shard keep their order, so placing similar records next to each other improves compression.
    """
    exchange = Exchange.to(df.sparkSession, n_shards)

    def pack_blocks(batch: pa.RecordBatch, hop: int) -> list:
        addresses = exchange.addresses(batch["shard"].to_numpy(), hop)
        order = np.argsort(
            addresses.astype(np.min_scalar_type(2 * n_shards)), kind="stable"
        )
        runs = list(iter_runs(addresses[order]))
        compressor = zstandard.ZstdCompressor(level=1)
        return [
            [run[0] for run in runs],
            [
                _serialize_block(batch.take(order[start:end]), compressor)
                for _, start, end in runs
            ],
        ]

    def relay(hop: int, address: int, blocks: Iterator[bytes]) -> Rows:
        return (
            pack_blocks(batch, hop)
            for batch in coalesce_batches(map(_deserialize_block, blocks))
        )

    map_output = map_batches(
        df,
        lambda batches: (pack_blocks(batch, 0) for batch in map_fn(batches)),
        BLOCK_SCHEMA,
    )
    return exchange.deliver(
        map_output,
        relay,
        lambda shard, blocks: reduce_fn(map(_deserialize_block, blocks)),
        schema,
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int = 24 << 20
) -> Iterator[pa.RecordBatch]:
    """Concatenate record batches into batches of at least ``min_bytes``. The last one may be smaller."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            buffered = [pa.concat_batches(buffered)]
            n_bytes = 0
            yield buffered.pop()
    if buffered:
        buffered = [pa.concat_batches(buffered)]
        yield buffered.pop()


def _map_blocks_by_address(
    blocks: DataFrame, function: Callable[[int, Iterator[bytes]], Rows], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Rows:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for address, group in groupby(rows, itemgetter(0)):
            yield from function(address, map(itemgetter(1), group))

    return map_batches(
        blocks.sortWithinPartitions("address"), process_partition, schema
    )


def _serialize_block(
    records: pa.RecordBatch, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress the integers, split into byte planes so that shared bytes compress well, followed by the strings."""
    data, offsets = flat(records.columns[-1])
    integers = np.stack(
        [*[column.to_numpy() for column in records.columns[:-1]], np.diff(offsets)],
        axis=1,
    )
    byte_planes = np.ascontiguousarray(integers.view(np.uint8).T)
    stream = compressor.compressobj(size=byte_planes.size + len(data))
    header = " ".join([str(len(records)), *records.schema.names]).encode()
    body = (
        stream.compress(byte_planes),
        stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        stream.compress(data),
    )
    return b"".join([header, b"\n", *body, stream.flush()])


def _deserialize_block(block: bytes) -> pa.RecordBatch:
    header, _, body = block.partition(b"\n")
    n_records, *names = header.decode().split()
    byte_planes, data = np.split(
        np.frombuffer(zstandard.decompress(body), np.uint8),
        [8 * len(names) * int(n_records)],
    )
    *integers, lengths = (
        byte_planes.reshape(len(names), 8, -1)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)[:, :, 0]
    )
    return pa.record_batch([*integers, from_lengths(data.copy(), lengths)], names)
