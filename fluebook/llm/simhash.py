"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from fluebook.llm.batches import map_texts
from fluebook.llm.pivots import TILE_ROWS, find_spanning_edges
from fluebook.llm.words import (
    NOT_SPACE,
    TokenizedTexts,
    byte_class_mask,
    split_words,
    expand_group_indices,
)
from fluebook.operators.graphs import with_connected_component
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize, materialize_as_table, measure

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each ``(doc_id, text)`` row.

    Fingerprints that differ in at most ``max_distance`` bits are connected by an edge, and ``component_id`` is
    the smallest id in the connected component. Fingerprints are deduplicated before the search, so a group of
    exact duplicates costs the same as one document.

    Null texts and texts without words have fingerprint zero and are matched like any other. Duplicate rows each
    get an output row and count towards ``group_size``. Rows with a null id are matched as usual, but
    ``component_id`` is null only if the group has no other id. Each text is processed in full regardless of
    length, using working memory of up to fifty times its size.
    """
    fingerprints = materialize_as_table(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = measure(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n_docs")
        )
    )
    edges = find_spanning_edges(distinct_fingerprints, max_distance, tile_rows)
    components = materialize(
        with_connected_component(distinct_fingerprints.frame, "fingerprint", edges)
    )
    groups = components.groupBy("component").agg(
        F.min("first").alias("component_id"), F.sum("n_docs").alias("group_size")
    )
    duplicate_groups = lookup_join(
        components.select("fingerprint", "component"),
        groups.filter("group_size > 1"),
        ["component"],
    )
    return lookup_join(
        fingerprints, duplicate_groups.drop("component"), ["fingerprint"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            _majority_bits(
                *_hash_shingles(split_words(texts), shingle_words), len(texts)
            )
        ]

    return map_texts(docs, fingerprint_batch, "fingerprint long")


def _hash_shingles(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    # Normalize to one space after each word so that every shingle is a contiguous byte range.
    characters = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = byte_class_mask(words.data, NOT_SPACE).copy()
    characters[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = characters[keep_mask].tobytes()
    starts = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])

    word_counts = words.counts()
    text_indices, positions = expand_group_indices(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    start_words = words.bounds[text_indices] + positions
    end_words = np.minimum(start_words + shingle_words, words.bounds[text_indices + 1])
    shingles = map(
        normalized.__getitem__,
        map(slice, starts[start_words].tolist(), (starts[end_words] - 1).tolist()),
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(start_words),
        ),
        text_indices,
    )


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    n_hashes = np.bincount(text_indices, minlength=n_texts)[:, None]
    bin_offsets = text_indices * 256
    majority = np.empty((n_texts, 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            bin_offsets + byte_values, minlength=n_texts * 256
        ).reshape(n_texts, 256)
        majority[:, byte_index] = np.packbits(
            2 * (histograms @ _BYTE_TO_BITS) > n_hashes
        )
    return majority.view(np.int64).ravel()
