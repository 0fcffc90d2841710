"""Unpruned, interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998).

Counting takes one shuffle per order, highest order first. Each reduced shard of k-grams is stored as sorted hash
arrays and emits the counts needed for the (k-1)-grams: every k-gram is one *continuation* of its last k-1
symbols, and one *follower* of its first k-1. An entry therefore holds five values: its own count, the total
count of its followers, and the number of followers with a count of 1, 2 and 3+. Discounts are estimated from the
counts of counts across all shards, and are applied at scoring time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fluebook.llm.exchange import Exchange
from fluebook.llm.hash_arrays import (
    HashArrays,
    distinct,
    new_shared_dir_uri,
    write_shard,
)
from fluebook.llm.tallies import (
    NgramCounts,
    to_shuffle_blocks,
    count_texts,
    reduce_shards,
    make_shard_summary,
    collect_shard_summaries,
)
from fluebook.llm.words import hash_tuples, to_utf8_buffer, sliding_windows

UNKNOWN, START, END, FIRST_SYMBOL = range(4)

# Discounts for counts of 0, 1, 2 and 3+, used when an order has too few n-grams to estimate its own.
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])
_ENTRY_WIDTH = 5
_MIN_NGRAMS_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class Alphabet:
    """A model's vocabulary of ``size`` symbols, including the end-of-text symbol and any unknown symbol.

    ``encode`` returns the concatenated symbols of a batch of texts, and their start offsets plus the final end offset.
    """

    size: int
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _encode_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    return np.frombuffer(data, np.uint8) + np.uint16(FIRST_SYMBOL), offsets


BYTE_ALPHABET = Alphabet(256 + 1, _encode_bytes)


@dataclass(frozen=True)
class NgramModel:
    """A persisted model. Entries and discounts are ordered from unigrams up; ``root`` is the empty context's entry."""

    alphabet: Alphabet
    entries: list[HashArrays]
    discounts: list[np.ndarray]
    root: np.ndarray

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each encoded text, including its end-of-text symbol."""
        order = len(self.entries)
        ngrams, inverse = _find_distinct_ngrams(symbols, offsets, order)
        log_probs = np.where(
            ngrams[-1] == START, 0.0, np.log10(self.probabilities(ngrams))
        )
        return np.add.reduceat(
            log_probs[inverse], offsets[:-1] + order * np.arange(len(offsets) - 1)
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of the last symbol given its context, for n-grams of the model's order."""
        n_ngrams = ngrams.shape[1]
        probability = np.full(n_ngrams, 1 / self.alphabet.size)
        contexts = self.root[None]
        context_indices = np.zeros(n_ngrams, np.int64)
        for length, (table, discounts) in enumerate(
            zip(self.entries, self.discounts, strict=True), 1
        ):
            keys = hash_tuples(ngrams[-length:])
            inverse = np.arange(n_ngrams)
            if length < len(ngrams):
                # Lower-order n-grams repeat and are also the next symbol's context, so deduplicate before the lookup.
                keys = np.concatenate([keys, hash_tuples(ngrams[-length - 1 : -1])])
                unique_indices, inverse = distinct(keys)
                keys = keys[unique_indices]
            entries = table.lookup(keys)
            discounted_counts = entries[:, 0] - discounts[np.minimum(entries[:, 0], 3)]
            backoff_mass = contexts[:, 2:] @ discounts[1:]
            mass = (
                discounted_counts[inverse[:n_ngrams]]
                + backoff_mass[context_indices] * probability
            )
            total = contexts[:, 1].take(context_indices)
            np.divide(mass, total, out=probability, where=total > 0)
            contexts = entries
            context_indices = inverse[n_ngrams:]
        return probability


def train_model(
    docs: DataFrame,
    alphabet: Alphabet,
    order: int,
    n_shards: int | None = None,
    is_wanted: Callable[[pa.Array], np.ndarray] | None = None,
) -> NgramModel:
    """Count the n-grams of each full ``text`` passing the ``is_wanted`` filter, and write the model to shared storage.

    Each task holds one shard of one order; ``n_shards`` defaults to the number of shuffle partitions. Null text is
    treated as empty and contributes only its end-of-text symbol. Duplicate rows are counted each time. Empty input
    yields a uniform distribution.
    """
    if order < 1:
        raise ValueError("The order must be at least one.")
    spark = docs.sparkSession
    max_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    exchanges = [
        Exchange.to(
            spark, min(max_shards, 1 + alphabet.size**n // _MIN_NGRAMS_PER_SHARD)
        )
        for n in range(order + 1)
    ]
    folders = {
        length: new_shared_dir_uri(spark, f"{length}-grams")
        for length in range(1, order + 1)
    }

    blocks = count_texts(
        docs, partial(_count_ngrams, alphabet, order, is_wanted), exchanges[order]
    )
    for length in reversed(folders):
        blocks = reduce_shards(
            blocks,
            exchanges[length],
            partial(_store, folders[length], exchanges[length - 1]),
        )
    totals = collect_shard_summaries(blocks, order + 1, 6)

    entries = [
        HashArrays(
            folder,
            exchanges[length].n_shards,
            int(totals[length, 0]),
            _ENTRY_WIDTH if length < order else 1,
        )
        for length, folder in folders.items()
    ]
    total, n_unigrams, n_singletons, n_doubletons = totals[1, 1:5]
    root = np.array(
        [0, total, n_singletons, n_doubletons, n_unigrams - n_singletons - n_doubletons]
    )
    discounts = [_estimate_discounts(counts) for counts in totals[1:, 3:]]
    return NgramModel(
        alphabet, [table.on_executors(spark) for table in entries], discounts, root
    )


def _find_distinct_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded texts' distinct n-grams and each position's index into them. Padding ends in ``START``."""
    separator = np.array([END] + [START] * (order - 1), symbols.dtype)
    padded = np.insert(
        symbols, np.repeat(offsets, order), np.tile(separator, len(offsets))
    )[1:]
    ngrams = sliding_windows(padded, order)
    unique_indices, inverse = distinct(hash_tuples(ngrams))
    return np.array([column[unique_indices] for column in ngrams], np.int64), inverse


def _count_ngrams(
    alphabet: Alphabet, order: int, is_wanted: Callable | None, texts: pa.Array
) -> NgramCounts:
    ngrams, inverse = _find_distinct_ngrams(
        *alphabet.encode(texts.filter(is_wanted(texts)) if is_wanted else texts), order
    )
    non_padding = ngrams[-1] != START
    return NgramCounts(
        ngrams.compress(non_padding, axis=1), np.bincount(inverse)[None, non_padding]
    )


def _store(
    folder: str, onward: Exchange, shard: int, tally: NgramCounts
) -> Iterator[list]:
    write_shard(
        folder, shard, hash_tuples(tally.grams), tally.sums, suffix_type=np.uint32
    )

    # Padding-only n-grams serve as contexts but are never predicted.
    is_predicted = tally.sums[0] > 0
    ngrams = tally.grams.compress(is_predicted, axis=1)
    counts = tally.sums[0, is_predicted]
    counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    yield make_shard_summary(
        shard, len(ngrams), [counts.sum(), len(counts), *counts_of_counts]
    )

    if len(ngrams) > 1:
        yield to_shuffle_blocks(_compute_lower_order_counts(ngrams, counts), onward)


def _compute_lower_order_counts(ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    """Compute continuation counts for these n-grams' suffixes and follower counts for their contexts."""
    lower_order_ngrams = np.hstack([ngrams[1:], ngrams[:-1]])
    unique_indices, inverse = distinct(hash_tuples(lower_order_ngrams))
    suffix_indices, context_indices = inverse.reshape(2, -1)
    sums = np.zeros((_ENTRY_WIDTH, len(unique_indices)), np.int64)
    np.add.at(sums[0], suffix_indices, 1)
    np.add.at(sums[1], context_indices, counts)
    np.add.at(
        sums.ravel(),
        (np.minimum(counts, 3) + 1) * len(unique_indices) + context_indices,
        1,
    )
    return NgramCounts(lower_order_ngrams.take(unique_indices, axis=1), sums)


def _estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if not counts_of_counts.all():
        return _FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = (
        counts - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
    )
    return np.append(0.0, discounts) if (discounts > 0).all() else _FALLBACK_DISCOUNTS
