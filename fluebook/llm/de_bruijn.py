"""Build a weighted de Bruijn graph of a corpus's word n-grams, from which lower-order counts are derived.

Only the highest-order n-grams are counted. Each is an *edge* from its prefix *node* to its suffix node.
Every occurrence of a shorter phrase is either followed by another word or ends its text segment, so its count is
the total weight of the edges it prefixes, plus a *correction* for segments that end before an edge is complete.

Nearly all edges are rare. A phrase and its extensions are therefore routed to the same shard, which aggregates
them and rolls the weight of each rare edge up into the correction of its longest frequent prefix.
To avoid skew, the extensions of a very common phrase are spread across shards by their next words. Spark then
sums the shard outputs and compacts non-branching paths of frequent edges. All counts are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    size,
    struct,
)

from fluebook.llm.batches import map_batches, slice_batches, sanitize_text
from fluebook.llm.byte_strings import flat, take_prefixes, concat_ranges, substrings
from fluebook.llm.exchange import coalesce_batches, shuffle_records
from fluebook.llm.hash_arrays import assign_shards
from fluebook.llm.heavy_keys import HeavyKeys, heavy_keys
from fluebook.llm.words import (
    build_byte_class,
    byte_class_mask,
    splitmix64_mix,
    hash_byte_ranges,
    split_words,
)
from fluebook.operators.graphs import resolve_chain_ends
from fluebook.operators.lineage import materialize_as_table

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 32 << 20

_IN_WORD = build_byte_class(rb"[^\x20\x09.,;:!?\x0A-\x0D]")
_SEGMENT_DELIMITERS = build_byte_class(rb"[.,;:!?\x0A-\x0D]")
_SPACE = ord(" ")

# Estimates for sizing shards: bytes of memory per n-gram and bytes of input text per word.
_GRAM_BYTES, _WORD_BYTES = 64, 6

_WORDS_PER_BATCH = 50_000
_SAMPLES_PER_HEAVY_KEY = 50

# A phrase is encoded as its hex-encoded language followed by its words, separated by spaces.
_WEIGHTS_SCHEMA = "phrase binary, weight long"


@dataclass(frozen=True)
class PhraseGraph:
    """A compacted graph with edges of ``order`` words, exact for phrases that occur at least ``min_count`` times.

    ``paths`` has ``(lang, words, weight)``. Each row is a maximal path that no occurrence enters or leaves midway,
    i.e. a passage that always appears in full. ``corrections`` has the same schema, for phrases shorter than an edge.
    """

    paths: DataFrame
    corrections: DataFrame
    order: int
    min_count: int

    def counts(self) -> DataFrame:
        """Return ``(lang, words, count)`` for frequent phrases of up to ``order`` words. The empty phrase holds the total word count."""
        edges = f"transform(sequence(1, size(words) - {self.order - 1}), i -> slice(words, i, {self.order}))"
        weights = self.paths.selectExpr(
            "lang", f"explode({edges}) AS words", "weight"
        ).unionByName(self.corrections)
        prefixes = explode(
            expr("transform(sequence(0, size(words)), n -> slice(words, 1, n))")
        )
        prefix_counts = (
            weights.withColumn("words", prefixes)
            .groupBy("lang", "words")
            .agg(F.sum("weight").alias("count"))
        )
        return prefix_counts.filter(
            (col("count") >= self.min_count) | (size("words") == 0)
        )


def build_graph(
    docs: DataFrame, order: int, min_count: int, shard_bytes: int = SHARD_BYTES
) -> PhraseGraph:
    """Build the graph from the full ``text`` of every row, separately for each ``lang``.

    A-Z is lowercased. Segments are split on ``.,;:!?`` and line breaks, and words on spaces and tabs. A null text is
    treated as empty and a null language as ``und``. Duplicate rows all count. ``shard_bytes`` does not affect the result.
    """
    if order < 2 or min_count < 1:
        raise ValueError(
            "An edge has at least two words, and a phrase occurs at least once."
        )
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(F.hex(language).alias("lang"), sanitize_text().alias("text"))
    totals = (
        _EdgeCounter(order, min_count, shard_bytes)
        .run(texts)
        .groupBy("phrase")
        .agg(F.sum("weight").alias("weight"))
    )
    tokenized = totals.selectExpr("split(string(phrase), ' ') AS parts", "weight")
    weights = materialize_as_table(
        tokenized.selectExpr(
            "string(unhex(parts[0])) AS lang",
            f"slice(parts, 2, {order}) AS words",
            "weight",
        )
    )
    is_edge = (size("words") == order) & (col("weight") >= min_count)
    corrections = weights.filter(~is_edge).withColumn(
        "words", F.slice("words", 1, order - 1)
    )
    return PhraseGraph(
        _compact_edges(weights.filter(is_edge), corrections, order),
        corrections,
        order,
        min_count,
    )


@dataclass(frozen=True)
class _Ngrams:
    """A batch of n-grams, one per starting word: full edges, or shorter n-grams truncated at a segment end.

    ``hashes[k]`` hashes the language and the first ``k + 1`` words of each n-gram, or all its words if it has fewer.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    languages: pa.Array
    n_words: np.ndarray
    hashes: np.ndarray

    def phrases(self) -> pa.Array:
        """Return the n-grams as text, each prefixed with its language."""
        words = substrings(self.data, self.starts, self.ends)
        return pc.binary_join_element_wise(
            self.languages.cast(words.type), words, pa.scalar(b" ", words.type)
        )


@dataclass(frozen=True)
class _EdgeCounter:
    """Map and reduce steps for counting edges and n-grams truncated at a segment end.

    Each record holds the ``weight`` of a ``phrase`` of ``n_words`` words. Its prefixes of up to ``n_shared`` words
    also have extensions in other shards, so a single shard cannot determine whether they are rare.
    """

    order: int
    min_count: int
    shard_bytes: int
    n_shards: int = 1
    common: Broadcast[HeavyKeys] | None = None

    def run(self, texts: DataFrame) -> DataFrame:
        """Return partial phrase weights that sum to the frequent edges and the corrections."""
        n_words = (
            texts.select(F.sum(octet_length("text"))).first()[0] or 0
        ) // _WORD_BYTES
        ngrams_per_shard = 1 + self.shard_bytes // _GRAM_BYTES
        n_shards = max(
            1 + n_words // ngrams_per_shard,
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        counter = replace(self, n_shards=n_shards)
        if n_words > ngrams_per_shard:
            counter = replace(
                counter, common=self._common_phrases(texts, 1 + ngrams_per_shard // 8)
            )
        return shuffle_records(
            texts, counter.deal, n_shards, counter.fold_shard, _WEIGHTS_SCHEMA
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return pre-aggregated batches, with each record sharded by its shortest prefix that is not a heavy key."""
        return map(
            _sum_by_phrase, coalesce_batches(map(self._routed, self._grams(batches)))
        )

    def fold_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Aggregate a shard incrementally. If it still exceeds its memory budget, leave the whole aggregation to Spark."""
        buffered, overflowed = [], False
        for coalesced in coalesce_batches(batches, self.shard_bytes):
            buffered.append(coalesced)
            if sum(batch.nbytes for batch in buffered) >= 2 * self.shard_bytes:
                buffered = [_sum_by_phrase(pa.concat_batches(buffered))]
                overflowed |= buffered[0].nbytes >= 2 * self.shard_bytes
            if overflowed:
                yield _to_weight_columns(buffered.pop())
        if buffered:
            yield from self._folded(buffered)

    def _folded(self, batches: list[pa.RecordBatch]) -> Iterator[list]:
        """Roll each rare phrase's weight up into its prefix of one word fewer, from the longest phrases to the shortest."""
        rolled_up = []
        for n_words in range(self.order, -1, -1):
            level_batches = [
                batch.filter(pc.equal(batch["n_words"], n_words)) for batch in batches
            ]
            level_batches = [
                batch.append_column("count", batch["weight"]).drop_columns(
                    ["shard", "n_words"]
                )
                for batch in level_batches
            ]
            phrases = _sum_by_phrase(pa.concat_batches([*level_batches, *rolled_up]))
            n_shared, weights, counts = (
                phrases[name].to_numpy() for name in ("n_shared", "weight", "count")
            )
            keep_mask = (counts >= self.min_count) | (n_shared >= n_words)
            yield _to_weight_columns(phrases.filter(keep_mask & (weights > 0)))
            if n_words:
                data, offsets = flat(phrases["phrase"])
                last_spaces = np.flatnonzero(data == _SPACE)[n_words - 1 :: n_words]
                prefixes = take_prefixes(phrases["phrase"], last_spaces - offsets[:-1])
                rolled_up = [
                    pa.record_batch(
                        [n_shared, np.where(keep_mask, 0, weights), prefixes, counts],
                        phrases.schema,
                    )
                ]

    def _common_phrases(
        self, texts: DataFrame, min_heavy_count: int
    ) -> Broadcast[HeavyKeys]:
        # Sample texts and the words within them at the same rate, so that no single text dominates the estimate.
        step = max(1, round((min_heavy_count / _SAMPLES_PER_HEAVY_KEY) ** 0.5))

        def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for ngrams in self._grams(batches):
                has_prefix = np.arange(self.order)[:, None] < ngrams.n_words[::step]
                yield np.unique(
                    ngrams.hashes[:, ::step][has_prefix].view(np.int64),
                    return_counts=True,
                )

        sampled = map_batches(
            texts.sample(1 / step, seed=0), count_prefixes, "key long, weight long"
        )
        return heavy_keys(sampled, 1 / step**2, min_heavy_count)

    def _routed(self, ngrams: _Ngrams) -> pa.RecordBatch:
        n_shared = np.zeros_like(ngrams.n_words)
        keys = ngrams.hashes[0].copy()
        pending = np.arange(len(keys))
        for length, hashes in enumerate(ngrams.hashes if self.common else (), 1):
            keys[pending] = hashes[pending]
            is_heavy = self.common.value.weights_of(keys[pending]) > 0
            pending = pending[is_heavy & (ngrams.n_words[pending] >= length)]
            n_shared[pending] = length
        routing_columns = {
            "shard": assign_shards(keys, self.n_shards),
            "n_words": ngrams.n_words,
            "n_shared": n_shared,
        }
        return pa.record_batch(
            {
                **routing_columns,
                "weight": np.ones_like(n_shared),
                "phrase": ngrams.phrases(),
            }
        )

    def _grams(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Ngrams]:
        for batch in slice_batches(batches, _WORDS_PER_BATCH * _WORD_BYTES):
            words = split_words(batch["text"], _IN_WORD)
            segment_ends = np.searchsorted(
                words.starts,
                np.flatnonzero(byte_class_mask(words.data, _SEGMENT_DELIMITERS)),
            )
            segment_ends = np.repeat(segment_ends, np.diff(segment_ends, prepend=0))
            # Pack the words with a single space after each, so that every n-gram is a contiguous byte range.
            packed_words = np.frombuffer(words.data, np.uint8)[
                concat_ranges(words.starts, words.ends + 1)
            ]
            offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
            packed_words[offsets[1:] - 1] = _SPACE
            language_data, language_offsets = flat(batch["lang"])
            language_hashes = hash_byte_ranges(
                bytes(language_data), language_offsets[:-1], language_offsets[1:]
            )
            word_hashes = words.hashes()

            for chunk_start in range(0, len(segment_ends), _WORDS_PER_BATCH):
                word_indices = np.arange(
                    chunk_start, min(chunk_start + _WORDS_PER_BATCH, len(segment_ends))
                )
                n_words = np.minimum(
                    segment_ends[word_indices] - word_indices, self.order
                )
                row_indices = words.owners[word_indices]
                hashes = [language_hashes[row_indices]]
                for length in range(self.order):
                    extended_hashes = splitmix64_mix(
                        hashes[-1]
                        + word_hashes.take(word_indices + length, mode="clip")
                    )
                    hashes.append(
                        np.where(length < n_words, extended_hashes, hashes[-1])
                    )
                ends = offsets[word_indices + n_words] - 1
                languages = batch["lang"].take(row_indices)
                yield _Ngrams(
                    packed_words,
                    offsets[word_indices],
                    ends,
                    languages,
                    n_words,
                    np.stack(hashes[1:]),
                )


def _sum_by_phrase(records: pa.RecordBatch) -> pa.RecordBatch:
    """Group records by phrase, summing ``weight`` and, if present, ``count``."""
    encoded = records["phrase"].dictionary_encode()
    codes, columns = encoded.indices.to_numpy(), {}
    for name in records.schema.names:
        if name == "phrase":
            columns[name] = encoded.dictionary
            continue
        columns[name] = np.zeros(len(encoded.dictionary), np.int64)
        if name in ("weight", "count"):
            np.add.at(columns[name], codes, records[name].to_numpy())
        else:
            columns[name][codes] = records[name].to_numpy()
    return pa.record_batch(columns)


def _to_weight_columns(records: pa.RecordBatch) -> list:
    return [records["phrase"].cast(pa.binary()), records["weight"]]


def _compact_edges(edges: DataFrame, corrections: DataFrame, order: int) -> DataFrame:
    """Merge edges into paths across every node whose entire weight enters through one edge and leaves through one.

    Such nodes cannot form a cycle, because every segment is finite. Each path occurs in some segment, so it fits in a row.
    """
    endpoints_sql = f"""inline(array(
        struct(slice(words, 1, {order - 1}) AS node, true AS leaves),
        struct(slice(words, 2, {order - 1}) AS node, false AS leaves)))"""
    incident_edges = edges.selectExpr(
        "lang", "struct(lang, words) AS edge", "weight", endpoints_sql
    )
    node_corrections = corrections.filter(size("words") == order - 1).selectExpr(
        "lang", "words AS node", "weight"
    )
    links = (
        incident_edges.unionByName(node_corrections, allowMissingColumns=True)
        .groupBy("lang", "node")
        .agg(
            expr("max(edge) FILTER (WHERE NOT leaves) AS entering"),
            expr("max(edge) FILTER (WHERE leaves) AS leaving"),
            expr("count(*) = 2 AND min(weight) = max(weight) AS is_unary"),
        )
        .filter("is_unary AND entering IS NOT NULL AND leaving IS NOT NULL")
        .selectExpr("entering AS node", "leaving AS next")
    )
    with_chain_ends = edges.withColumn("node", struct("lang", "words")).join(
        resolve_chain_ends(links), "node", "left"
    )
    first_words = expr(
        "sort_array(collect_list(struct(-coalesce(hops, 0), words[0] AS word))).word AS first_words"
    )
    paths = with_chain_ends.groupBy(
        coalesce("end", "node").alias("last"), "weight"
    ).agg(first_words)
    path_words_sql = f"concat(first_words, slice(last.words, 2, {order - 1})) AS words"
    return materialize_as_table(paths.selectExpr("last.lang", path_words_sql, "weight"))
