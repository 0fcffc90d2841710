"""Benchmark contamination detection in training documents, using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``span_words`` words, the k-gram with the minimum hash is selected as a fingerprint, with ties
going to the rightmost. Selection depends only on the window, so two texts that share a window also share a
fingerprint at the same offset in it. Each fingerprint carries its context words. A hit is expanded into the few
full-length candidate spans within that context, and a candidate matches if the benchmark has the same span.
The benchmark index has one row per span, however many items contain it, so the joins don't fan out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    pmod,
    sha2,
    shiftright,
    sort_array,
    to_json,
    unhex,
)

from fluebook.llm.batches import (
    extend_schema,
    map_batches,
    slice_batches,
    sanitize_text,
)
from fluebook.llm.byte_strings import concat_ranges, substrings
from fluebook.llm.corpus import row_key
from fluebook.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    splitmix64_mix,
    split_words,
    hash_tuples,
    sliding_windows,
)
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import MaterializedTable, materialize_as_table, measure

SPAN_WORDS = 10
GRAM_WORDS = 6

# The broadcast Bloom filter of benchmark fingerprints is capped at 16 MB. Saturation only lets more rows reach the join.
_BLOOM_WORDS_PER_FINGERPRINT = 32
_MAX_BLOOM_WORDS = 1 << 21

_HITS_PER_BATCH = 10_000

# ``span`` is the window length in words, ``near`` holds the context words, and ``first`` is the position of ``near[0]``.
_FINGERPRINT_SCHEMA = "span long, fingerprint long, first long, near array<string>"
_CANDIDATE_SPAN_KEY = ["fingerprint", "span", "run"]


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find every span of ``span_words`` words shared by a ``(doc_id, text)`` document and an ``(item_id, text)`` item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Items shorter than a span
    must match in full. Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (the number of
    matched words), ``spans`` (their word position ranges, end exclusive) and the sorted ``item_ids``.
    ``gram_words`` only affects performance, not the result. Texts are scanned once and are not shuffled.

    Null texts and texts without words match nothing, on either side. Duplicate documents and those with null ids
    each produce a row. Duplicate items are listed once; an item with a null id still matches but is not listed.
    Texts are never truncated, and peak memory can reach 50x the text size.
    """
    if min(span_words, gram_words) < 1:
        raise ValueError("Spans and k-grams need at least one word.")
    span_index, item_sets = _build_span_index(
        _expand_candidate_spans(
            _fingerprint_benchmark_items(benchmark, span_words, gram_words)
        )
    )
    scanned = materialize_as_table(_scan(docs, span_index, gram_words))
    hits = lookup_join(
        _expand_candidate_spans(scanned.filter("fingerprint IS NOT NULL")),
        span_index,
        _CANDIDATE_SPAN_KEY,
    )
    ranges_agg = expr("collect_set(struct(start, start + span AS `end`)) AS ranges")
    ranges_by_item_set = hits.groupBy("doc", "sharers").agg(ranges_agg)
    merge_aggs = (
        "flatten(collect_list(ranges)) AS ranges",
        "array_distinct(flatten(collect_list(item_ids))) AS item_ids",
    )
    doc_matches = (
        lookup_join(ranges_by_item_set, item_sets, ["sharers"])
        .groupBy("doc")
        .agg(*map(expr, merge_aggs))
    )
    hit_positions = expr(
        "sort_array(array_distinct(flatten(transform(ranges, r -> sequence(r.start, r.`end` - 1)))))"
    )
    doc_lengths = scanned.filter("fingerprint IS NULL").select("doc", "n_words")
    joined = lookup_join(
        doc_lengths,
        doc_matches.select("doc", "item_ids", hit_positions.alias("hit")),
        ["doc"],
        "left",
    )
    return joined.withColumn("hit", coalesce("hit", array())).selectExpr(
        "doc.id AS doc_id",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        """zip_with(
            filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
            filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
            (head, tail) -> named_struct('start', head, 'end', tail + 1)) AS spans""",
        "sort_array(coalesce(item_ids, array())) AS item_ids",
    )


def winnow(
    words: TokenizedTexts, word_hashes: np.ndarray, span: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word positions and fingerprints of the k-grams selected from windows of ``span`` words."""
    k = min(gram_words, span)
    gram_hashes = hash_tuples(sliding_windows(word_hashes, k))
    windows = sliding_windows(gram_hashes, span - k + 1)
    min_hashes = windows[0].copy()
    min_offsets = np.zeros(windows.shape[1], np.int32)
    for offset, candidates in enumerate(windows[1:], 1):
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    starts = words.window_starts(span)
    is_selected = np.zeros(len(word_hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, splitmix64_mix(gram_hashes[positions] + np.uint64(span)).view(
        np.int64
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, span_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            word_hashes = words.hashes()
            span_lengths = np.minimum(words.counts(), span_words)[words.owners]
            for span in np.unique(span_lengths).tolist():
                positions, fingerprints = winnow(words, word_hashes, span, gram_words)
                matches_length = span_lengths[positions] == span
                gram_starts = positions[matches_length]
                item_ids = batch["item_id"].take(words.owners[gram_starts])
                yield [
                    item_ids,
                    span_lengths[gram_starts],
                    fingerprints[matches_length],
                    *_extract_context_words(words, gram_starts, span, gram_words),
                ]

    texts = benchmark.select("item_id", sanitize_text().alias("text"))
    return map_batches(
        texts,
        fingerprint_batches,
        extend_schema(texts.select("item_id"), _FINGERPRINT_SCHEMA),
    )


def _expand_candidate_spans(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into every ``span``-word window containing its k-gram, adding ``start`` and ``run`` (its text)."""
    exploded = fingerprints.selectExpr(
        "*", "explode(sequence(0, int(size(near) - span))) AS shift"
    )
    return exploded.selectExpr(
        "*",
        "first + shift AS start",
        "array_join(slice(near, shift + 1, span), ' ') AS run",
    )


def _build_span_index(
    candidate_spans: DataFrame,
) -> tuple[MaterializedTable, DataFrame]:
    """Return the distinct spans, each with a digest of its item ids (``sharers``), and a digest-to-``item_ids`` lookup table."""
    grouped = (
        candidate_spans.select(*_CANDIDATE_SPAN_KEY, "item_id")
        .distinct()
        .groupBy(_CANDIDATE_SPAN_KEY)
    )
    span_items = grouped.agg(sort_array(collect_list("item_id")).alias("item_ids"))
    span_items = materialize_as_table(
        span_items.withColumn("sharers", unhex(sha2(to_json("item_ids"), 256)))
    )
    return measure(span_items.drop("item_ids")), span_items.select(
        "sharers", "item_ids"
    ).dropDuplicates(["sharers"])


def _scan(docs: DataFrame, items: MaterializedTable, gram_words: int) -> DataFrame:
    """Emit one word-count row per document, plus one row per fingerprint that passes the benchmark's Bloom filter."""
    span_lengths = [row.span for row in items.frame.select("span").distinct().collect()]
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        bitmap = bloom_broadcast.value
        for batch in slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            yield [batch["doc"], words.counts(), *[[None] * len(batch)] * 4]
            word_hashes = words.hashes()
            for span in span_lengths:
                positions, fingerprints = winnow(words, word_hashes, span, gram_words)
                bloom_hits = np.flatnonzero(
                    bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints & 63) & 1
                )
                for chunk in np.array_split(
                    bloom_hits, 1 + len(bloom_hits) // _HITS_PER_BATCH
                ):
                    gram_starts = positions[chunk]
                    leading_cols = [
                        batch["doc"].take(words.owners[gram_starts]),
                        [None] * len(gram_starts),
                        [span] * len(gram_starts),
                    ]
                    yield [
                        *leading_cols,
                        fingerprints[chunk],
                        *_extract_context_words(words, gram_starts, span, gram_words),
                    ]

    texts = docs.select(row_key("text").alias("doc"), sanitize_text().alias("text"))
    return map_batches(
        texts,
        scan_batches,
        extend_schema(texts.select("doc"), f"n_words long, {_FINGERPRINT_SCHEMA}"),
    )


def _build_bloom_filter(items: MaterializedTable) -> np.ndarray:
    bitmap = np.zeros(
        min(1 + items.n_rows * _BLOOM_WORDS_PER_FINGERPRINT, _MAX_BLOOM_WORDS), np.int64
    )
    by_slot = items.frame.groupBy(
        pmod(shiftright("fingerprint", 6), len(bitmap)).alias("slot")
    )
    slot_bits = by_slot.agg(
        expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    bitmap[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bitmap


def _extract_context_words(
    words: TokenizedTexts, positions: np.ndarray, span: int, gram_words: int
) -> tuple[np.ndarray, pa.Array]:
    """Return each k-gram's context (all words of the spans containing it) as a start position in its text and a word list."""
    text_ids = words.owners[positions]
    starts = np.maximum(positions - max(span - gram_words, 0), words.bounds[text_ids])
    ends = np.minimum(positions + span, words.bounds[text_ids + 1])
    word_ids = concat_ranges(starts, ends)
    context_words = substrings(
        np.frombuffer(words.data, np.uint8),
        words.starts[word_ids],
        words.ends[word_ids],
    ).cast(pa.string())
    return starts - words.bounds[text_ids], pa.ListArray.from_arrays(
        np.append(0, np.cumsum(ends - starts)), context_words
    )
