"""Exact substring deduplication, using a suffix array sorted only up to the minimum repeat length.

The suffix sort is distributed across tasks. Suffixes are bucketed by the minimizer *label* of their leading
*window*. Adjacent windows usually share a label, so they are shuffled together as one text *segment*, and each
byte is shuffled three or four times instead of a hundred. A radix sort of each bucket then groups equal windows,
and all but the earliest in a group are duplicates. Labels are only used for partitioning; matches compare bytes.

A skewed bucket is split: salted across tasks if sampling detects the skew, and within its task otherwise. A duplicate
within a split is also a duplicate in the corpus. The first occurrences from each split are compared in another pass,
with labels that depend on more of their bytes. This bounds memory for any input and keeps the result exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lead,
    length,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from fluebook.llm.batches import extend_schema, map_batches, iter_runs, slice_batches
from fluebook.llm.byte_strings import flat, from_lengths, concat_ranges, substrings
from fluebook.llm.exchange import coalesce_batches, shuffle_records
from fluebook.llm.hash_arrays import assign_shards
from fluebook.llm.heavy_keys import HeavyKeys, heavy_keys
from fluebook.llm.suffix_sort import sort_suffixes, is_run_start, compute_minimizers
from fluebook.llm.words import splitmix64_mix, hash_tuples
from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.lineage import materialize_as_table, measure

MIN_BYTES = 100
SHARD_BYTES = 32 << 20

# A segment's start position. Sorting by these columns, in this order, determines which window occurs first.
_POSITION_COLUMNS = ("doc", "variant", "start")
_TEXT_KEY_COLUMNS = ["doc", "variant"]

# Each row is a duplicate byte range or, if data is not null, a segment for the next pass.
_MATCHES_SCHEMA = "doc long, variant long, start long, end long, data binary"

# Text is labelled and sorted in batches of this size, which fit in the CPU cache.
_BATCH_BYTES = 1 << 17
_SAMPLES_PER_SALT = 50

# Windows per section of a text. Segments never cross sections, and each section gets one salt in a skewed
# bucket. This makes partitioning deterministic on task retry, regardless of input row order.
_SECTION_WINDOWS = 4096


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each ``(doc_id, text)`` row all substrings of ``min_bytes`` UTF-8 bytes that also occur earlier.

    An earlier occurrence is in a document with a smaller integer ``doc_id``, or at a lower offset in the same one.
    Substrings may overlap, never span documents, and are matched against the original input. The result has
    ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges as ``(start, end)``, and the ``kept`` bytes. A range
    boundary may fall inside a multi-byte character.

    Null text is treated as empty. Duplicate rows count as one document, and each gets an output row. Different texts
    with the same id are separate documents ordered by hash, and null ids sort last. Long texts are processed in
    chunks, so they only need to fit in a row. ``shard_bytes`` is how much a task sorts at once and does not affect
    the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    keyed_docs, distinct_texts = _assign_text_keys(docs)
    segments = distinct_texts.filter(length("data") >= min_bytes).selectExpr(
        *_TEXT_KEY_COLUMNS, "0L AS start", "data"
    )
    ranges = _merge_ranges(
        _find_repeated_ranges(
            segments, min_bytes, max(shard_bytes, 64 * (min_bytes + 64))
        )
    )
    joined = lookup_join(keyed_docs, ranges, _TEXT_KEY_COLUMNS, "left").selectExpr(
        "doc_id", "coalesce(cuts, array()) AS cuts", "data"
    )
    output_fields = (
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return map_batches(
        joined, _remove_ranges, extend_schema(docs.select("doc_id"), output_fields)
    )


@dataclass(frozen=True)
class _DedupPass:
    """One shuffle-and-sort pass over ``depth``-byte windows, labelled by minimizers of ``anchor`` bytes."""

    depth: int
    anchor: int
    seed: int
    shard_bytes: int
    n_shards: int = 1
    crowded: Broadcast[HeavyKeys] | None = None

    @property
    def lane_bytes(self) -> int:
        """Target size in bytes of each salted partition of a skewed bucket."""
        return self.shard_bytes // 4

    def run(self, segments: DataFrame, n_segments: int, n_windows: int) -> DataFrame:
        """Return the duplicate ranges found in ``segments`` and the segments that need another pass."""
        spark = segments.sparkSession
        n_bytes = n_windows + (
            n_segments + 2 * n_windows // (self.depth - self.anchor + 2)
        ) * (self.depth + 56)
        sized_pass = replace(
            self,
            n_shards=max(
                1 + n_bytes // self.shard_bytes, spark.sparkContext.defaultParallelism
            ),
        )
        if n_bytes > self.shard_bytes:
            fraction = min(1.0, _SAMPLES_PER_SALT * self.depth / self.lane_bytes)
            sampled_sizes = map_batches(
                segments.sample(fraction, self.seed),
                self.bucket_sizes,
                "key long, weight long",
            )
            sized_pass = replace(
                sized_pass, crowded=heavy_keys(sampled_sizes, fraction, self.lane_bytes)
            )
        return shuffle_records(
            segments,
            sized_pass.deal,
            sized_pass.n_shards,
            sized_pass.sort_shard,
            _MATCHES_SCHEMA,
        )

    def bucket_sizes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield the label and byte size of each segment that would be shuffled."""
        for labels, segments in self._labelled(batches):
            yield [labels.view(np.int64), np.diff(flat(segments["data"])[1])]

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign segments to shards, sorted by bucket so that a shuffle block stores duplicate text only once."""
        for batch in coalesce_batches(
            self._routed(*labelled) for labelled in self._labelled(batches)
        ):
            yield batch.take(
                np.argsort(batch["bucket"].to_numpy().astype(np.uint16), kind="stable")
            )

    def sort_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Find the duplicates in one shard. If it exceeds the memory limit, all its buckets are treated as split."""
        overflowed = False
        for batch in coalesce_batches(batches, 2 * self.shard_bytes):
            overflowed |= batch.nbytes >= 2 * self.shard_bytes
            order = np.lexsort(
                [
                    batch[name].to_numpy()
                    for name in reversed(("bucket", *_POSITION_COLUMNS))
                ]
            )
            lengths = np.diff(flat(batch["data"])[1])[order]
            is_bucket_start, is_oversized = _split_large_buckets(
                is_run_start(batch["bucket"].to_numpy()[order]),
                lengths,
                self.shard_bytes // 16,
            )
            is_split = (
                is_oversized | (batch["is_split"].to_numpy()[order] > 0) | overflowed
            )
            bucket_starts = np.maximum.accumulate(
                np.where(is_bucket_start, np.cumsum(lengths) - lengths, 0)
            )
            for _, start, end in iter_runs(bucket_starts // _BATCH_BYTES):
                yield from self._findings(
                    batch.take(order[start:end]),
                    is_bucket_start[start:end],
                    is_split[start:end],
                )

    def _labelled(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, dict]]:
        """Split segments wherever the window label changes, and yield them with their labels."""
        for chunk in _split_with_overlap(batches, self.depth - 1):
            data, offsets = flat(chunk["data"])
            labels = compute_minimizers(data, self.depth, self.anchor, self.seed)
            is_segment_start = is_run_start(labels)
            is_segment_start[offsets[:-1]] = is_segment_start[
                _find_section_starts(chunk, offsets, self.depth)
            ] = True
            starts = np.flatnonzero(is_segment_start)
            text_ends = offsets[np.searchsorted(offsets, starts, "right")]
            ends = np.minimum(
                np.append(starts[1:], len(labels)) + self.depth - 1, text_ends
            )
            has_window = ends - starts >= self.depth
            starts = starts[has_window]
            ends = ends[has_window]
            yield labels[starts], {
                **_to_corpus_positions(chunk, offsets, starts),
                "data": substrings(data, starts, ends),
            }

    def _routed(self, labels: np.ndarray, segments: dict) -> pa.RecordBatch:
        estimated_bytes = (
            self.crowded.value.weights_of(labels)
            if self.crowded
            else np.zeros(len(labels), np.int64)
        )
        n_salts = 1 + estimated_bytes // self.lane_bytes
        sections = np.stack(
            [
                segments["doc"],
                segments["variant"],
                segments["start"] // _SECTION_WINDOWS,
            ]
        )
        salts = hash_tuples(sections) % n_salts.view(np.uint64)
        salted_keys = splitmix64_mix(labels + salts)
        partition_columns = {
            "shard": assign_shards(salted_keys, self.n_shards),
            "bucket": salted_keys.view(np.int64) & 0xFFFF,
        }
        return pa.record_batch(
            {**partition_columns, "is_split": np.minimum(n_salts - 1, 1), **segments}
        )

    def _findings(
        self,
        segments: pa.RecordBatch,
        is_bucket_start: np.ndarray,
        is_split: np.ndarray,
    ) -> Iterator[list]:
        """Sort whole buckets to find duplicate windows. Segments must be in corpus order within each bucket."""
        data, offsets = flat(segments["data"])
        starts = offsets[:-1]
        stops = offsets[1:] - (self.depth - 1)
        suffixes = concat_ranges(starts, stops)
        bucket_start_mask = np.zeros(len(data), bool)
        bucket_start_mask[starts[is_bucket_start]] = True
        sorted_suffixes, is_earliest = sort_suffixes(
            data, suffixes, bucket_start_mask[suffixes], self.depth
        )

        is_duplicate, in_split_bucket = np.zeros((2, len(data)), bool)
        is_duplicate[sorted_suffixes[~is_earliest]] = True
        in_split_bucket[concat_ranges(starts[is_split], stops[is_split])] = True
        for window_mask, needs_next_pass in (
            (is_duplicate, False),
            (in_split_bucket & ~is_duplicate, True),
        ):
            if window_mask.any():
                range_starts, range_ends = _windows_to_byte_ranges(
                    np.flatnonzero(window_mask), offsets, self.depth
                )
                corpus_positions = _to_corpus_positions(segments, offsets, range_starts)
                texts = (
                    substrings(data, range_starts, range_ends).cast(pa.binary())
                    if needs_next_pass
                    else pa.nulls(len(range_ends), "binary")
                )
                yield [
                    *corpus_positions.values(),
                    corpus_positions["start"] + range_ends - range_starts,
                    texts,
                ]


def _assign_text_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows and the distinct texts, as ``data`` keyed by ``(doc, variant)``. Unique ids get variant zero."""
    keyed_docs = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        coalesce(col("text").cast("string"), lit("")).cast("binary").alias("data"),
    )
    duplicate_ids = measure(
        keyed_docs.groupBy("doc")
        .agg((F.count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    if not duplicate_ids.n_rows:
        keyed_docs = keyed_docs.withColumn("variant", lit(0).cast("long"))
        return keyed_docs, keyed_docs
    variant = expr("if(is_shared, xxhash64(data, doc_id IS NULL), 0)")
    keyed_docs = lookup_join(keyed_docs, duplicate_ids, ["doc"], "left").withColumn(
        "variant", variant
    )
    unique_id_docs, duplicate_id_docs = (
        keyed_docs.filter(condition).select(*_TEXT_KEY_COLUMNS, "data")
        for condition in ("is_shared IS NULL", "is_shared")
    )
    return keyed_docs, unique_id_docs.union(duplicate_id_docs.distinct())


def _find_repeated_ranges(
    segments: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return a ``(doc, variant, start, end)`` byte range per run of duplicate windows. Runs never share a window."""
    range_dfs = [
        segments.selectExpr(*_POSITION_COLUMNS, "0L AS `end`").filter(lit(False))
    ]
    slack = window_bytes * 3 // 4
    for seed in count():
        n_segments, n_windows = segments.select(
            F.count("*"), F.sum(length("data") - (window_bytes - 1))
        ).first()
        if not n_segments:
            return union_by_name(range_dfs)
        dedup_pass = _DedupPass(window_bytes, window_bytes - slack, seed, shard_bytes)
        matches = materialize_as_table(dedup_pass.run(segments, n_segments, n_windows))
        range_dfs.append(matches.filter("data IS NULL").drop("data"))
        segments = matches.filter("data IS NOT NULL").drop("end")
        slack = slack // 8


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into sorted ``cuts``. A text has fewer ranges than bytes."""
    window_spec = Window.partitionBy(_TEXT_KEY_COLUMNS).orderBy("start")
    prev_end = lag("end", default=-1).over(window_spec)
    next_start = lead("start").over(window_spec)
    boundaries = ranges.select(
        *_TEXT_KEY_COLUMNS,
        when(col("start") > prev_end, col("start")).alias("opening"),
        when(next_start.isNull() | (next_start > col("end")), col("end")).alias(
            "closing"
        ),
    )
    starts, ends = (sort_array(collect_list(name)) for name in ("opening", "closing"))
    merged_ranges = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return boundaries.groupBy(_TEXT_KEY_COLUMNS).agg(merged_ranges.alias("cuts"))


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slice_batches(batches):
        data, offsets = flat(batch["data"])
        row_indices = batch["cuts"].value_parent_indices().to_numpy()
        starts, ends = (
            bounds.to_numpy() + offsets[row_indices]
            for bounds in batch["cuts"].flatten().flatten()
        )
        lengths = np.diff(
            np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]])
        )
        kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        kept_lengths = np.diff(offsets) - np.bincount(
            row_indices, ends - starts, len(batch)
        ).astype(np.int64)
        yield [
            batch["doc_id"],
            np.diff(offsets),
            batch["cuts"],
            from_lengths(kept_bytes, kept_lengths).cast(pa.binary()),
        ]


def _split_with_overlap(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield small batches, splitting long segments into overlapping chunks so each window is in exactly one."""
    for batch in slice_batches(batches, _BATCH_BYTES):
        data, offsets = flat(batch["data"])
        if len(data) <= 4 * _BATCH_BYTES:
            yield batch
            continue
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            for chunk_start in range(start, end - overlap, _BATCH_BYTES):
                chunk = pa.array(
                    [
                        data[
                            chunk_start : min(chunk_start + _BATCH_BYTES + overlap, end)
                        ].tobytes()
                    ]
                )
                yield pa.record_batch(
                    {
                        **_to_corpus_positions(batch, offsets, np.array([chunk_start])),
                        "data": chunk,
                    }
                )


def _to_corpus_positions(
    segments: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Map positions in the concatenated segment bytes to ``(doc, variant, start)`` positions in the corpus."""
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    corpus_positions = {
        name: segments[name].to_numpy()[row_indices] for name in _POSITION_COLUMNS
    }
    corpus_positions["start"] += positions - offsets[row_indices]
    return corpus_positions


def _find_section_starts(
    segments: pa.RecordBatch, offsets: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return the position of each section's first window in the concatenated segment bytes."""
    starts = segments["start"].to_numpy()
    first_section, stop_section = (
        -(-bound // _SECTION_WINDOWS)
        for bound in (starts, starts + np.diff(offsets) - (window_bytes - 1))
    )
    return concat_ranges(first_section, stop_section) * _SECTION_WINDOWS + np.repeat(
        offsets[:-1] - starts, stop_section - first_section
    )


def _windows_to_byte_ranges(
    windows: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each run of consecutive windows within a segment."""
    is_range_start = is_run_start(
        windows - np.arange(len(windows)) + np.searchsorted(offsets, windows, "right")
    )
    return (
        windows[is_range_start],
        windows[np.append(is_range_start[1:], True)] + window_bytes,
    )


def _split_large_buckets(
    is_bucket_start: np.ndarray, lengths: np.ndarray, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split buckets into parts of about ``max_bytes``.

    Return two masks: the segments that start a part, and the segments whose bucket was split.
    """
    bucket_ids = np.cumsum(is_bucket_start) - 1
    starts = np.cumsum(lengths) - lengths
    part_ids = (starts - starts[is_bucket_start][bucket_ids]) // max_bytes
    return (
        is_bucket_start | is_run_start(part_ids),
        (np.bincount(bucket_ids, part_ids) > 0)[bucket_ids],
    )
