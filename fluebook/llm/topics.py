"""Topic assignment for an unlabelled corpus, by clustering hashed term-frequency vectors.

Each text's *sketch* is built by signed feature hashing of its longer words into a few components, with log-scaled
term frequencies. The per-language background is projected out, since the clusters would otherwise just separate
languages. K-means over the sketches of all documents then yields the topics.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, xxhash64

from fluebook.llm.batches import (
    matrix_to_list_array,
    extend_schema,
    map_batches,
    map_texts,
    slice_batches,
    sanitize_text,
)
from fluebook.llm.clustering import cluster_embeddings
from fluebook.llm.hash_arrays import distinct
from fluebook.llm.shallot import squared_distances
from fluebook.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_byte_ranges,
    split_words,
)
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import (
    MaterializedTable,
    materialize_as_table,
    measure,
    release,
)

N_TOPICS = 8
N_ROUNDS = 4

_N_COMPONENTS = 128
_SKETCH_NORM = 256
_TERM_BYTES = 5
_CANDIDATES_PER_TOPIC = 32


@dataclass(frozen=True)
class TopicModel:
    """A ``background`` vector per language (the sum of its sketches) and a centroid per topic."""

    backgrounds: MaterializedTable
    centroids: np.ndarray


def train_topic_model(
    docs: DataFrame, n_topics: int = N_TOPICS, n_rounds: int = N_ROUNDS
) -> TopicModel | None:
    """Fit a model on each row's full ``text`` and ``lang``, or return None if ``docs`` already has a ``topic`` column.

    Rows are not deduplicated, a null language forms its own group, and texts without a long word are excluded.
    """
    if "topic" in docs.columns:
        return None

    def sketch_texts(texts: pa.Array) -> list:
        sketches = _compute_sketches(split_words(texts, ALPHANUMERIC))
        return [sketches.any(axis=1), matrix_to_list_array(sketches)]

    def compute_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["vec_id"],
                matrix_to_list_array(
                    _remove_background(
                        _to_matrix(batch["sketch"]), _to_matrix(batch["background"])
                    )
                ),
            ]

    texts = docs.select(
        xxhash64("text").alias("vec_id"), struct("lang").alias("_language"), "text"
    )
    sketches = map_texts(
        texts,
        sketch_texts,
        "has_terms boolean, sketch array<short>",
        ("vec_id", "_language"),
    )
    sketches = materialize_as_table(sketches.filter("has_terms"))
    sums_sql = ", ".join(
        f"float(sum(sketch[{component}]))" for component in range(_N_COMPONENTS)
    )
    backgrounds = measure(
        sketches.groupBy("_language").agg(expr(f"array({sums_sql}) AS background"))
    )
    joined = lookup_join(sketches, backgrounds, ["_language"])
    vectors = map_batches(
        joined, compute_residuals, "vec_id long, embedding array<short>"
    )
    clusters = cluster_embeddings(
        vectors,
        _N_COMPONENTS,
        n_topics,
        n_rounds,
        scale=1,
        oversampling=_CANDIDATES_PER_TOPIC,
    )
    release(sketches, clusters.assignment)
    return TopicModel(backgrounds, clusters.centroids)


def with_tokens_and_topic(
    docs: DataFrame, passthrough_cols: Sequence[str], model: TopicModel | None
) -> DataFrame:
    """Return ``passthrough_cols`` plus ``n_tokens`` (the word count) and ``topic``, taken from ``docs`` if ``model`` is None.

    A null text has zero tokens. The model assigns a null topic to texts with no word of at least five bytes.
    """
    if model is None:
        return map_texts(
            docs, _count_tokens, "n_tokens long", [*passthrough_cols, "topic"]
        ).select(*passthrough_cols, "n_tokens", "topic")
    centroids = (
        model.centroids
        if len(model.centroids)
        else np.zeros((1, _N_COMPONENTS), np.int64)
    )

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for *passthrough, backgrounds, texts in (
            batch.columns for batch in slice_batches(batches)
        ):
            words = split_words(texts, ALPHANUMERIC)
            sketches = _compute_sketches(words)
            vectors = _remove_background(sketches, _to_matrix(backgrounds))
            topics = np.argmin(
                [squared_distances(vectors, centroid) for centroid in centroids], axis=0
            )
            yield [
                *passthrough,
                words.counts(),
                pa.array(topics, mask=~sketches.any(axis=1)),
            ]

    rows = docs.select(
        struct(*passthrough_cols).alias("row"),
        struct("lang").alias("_language"),
        sanitize_text().alias("_text"),
    )
    background = expr(
        f"coalesce(background, array_repeat(0F, {_N_COMPONENTS})) AS _background"
    )
    joined = lookup_join(rows, model.backgrounds, ["_language"], "left").select(
        "row.*", background, "_text"
    )
    return map_batches(
        joined,
        assign_topics,
        extend_schema(docs.select(*passthrough_cols), "n_tokens long, topic long"),
    )


def _count_tokens(texts: pa.Array) -> list[np.ndarray]:
    return [split_words(texts, ALPHANUMERIC).counts()]


def _compute_sketches(words: TokenizedTexts) -> np.ndarray:
    """Return one integer vector per text, scaled to a fixed L2 norm, or all zeros if the text has no long word."""
    is_long = words.ends - words.starts >= _TERM_BYTES
    term_hashes = hash_byte_ranges(
        words.data, words.starts[is_long], words.ends[is_long]
    )
    text_ids = words.owners[is_long]
    unique_indices, codes = distinct(term_hashes + text_ids.view(np.uint64))
    term_hashes = term_hashes[unique_indices].view(np.int64)
    weights = np.sign(term_hashes) * (1 + np.log(np.bincount(codes)))
    flat_indices = (
        text_ids[unique_indices] * _N_COMPONENTS + term_hashes % _N_COMPONENTS
    )
    sums = np.bincount(
        flat_indices, weights, len(words.counts()) * _N_COMPONENTS
    ).reshape(-1, _N_COMPONENTS)
    return np.rint(_SKETCH_NORM * _l2_normalize(sums)).astype(np.int16)


def _remove_background(sketches: np.ndarray, backgrounds: np.ndarray) -> np.ndarray:
    directions = _l2_normalize(backgrounds)
    return np.rint(
        sketches - (sketches * directions).sum(axis=1, keepdims=True) * directions
    ).astype(np.int16)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, _N_COMPONENTS)
