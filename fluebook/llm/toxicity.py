"""Document- and sentence-level toxicity detection using noisy-OR multiple-instance learning.

Only documents are labelled. A logistic model scores each sentence from its words and their stems, and a
document is clean only if all of its sentences are. Fitting that product to the labels attributes toxicity
to individual sentences. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fluebook.llm.batches import map_texts, slice_batches
from fluebook.llm.hash_arrays import distinct
from fluebook.llm.training import (
    DEFAULT_SAMPLE_LIMITS,
    Adam,
    SampleLimits,
    sample_labelled_texts,
    sigmoid,
)
from fluebook.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    TokenizedTexts,
    build_byte_class,
    byte_class_mask,
    hash_byte_ranges,
    split_words,
)

THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6, 7)
_SENTENCE_TERMINATORS = build_byte_class(rb"[.!?]")
_UTF8_CONTINUATION_BYTES = build_byte_class(rb"[\x80-\xBF]")

# Feature selection threshold: the minimum log-likelihood ratio for being more frequent in toxic texts.
_MIN_EVIDENCE = 2.0
# Each feature's L1 penalty is this value divided by its squared log-likelihood ratio.
_L1_PENALTY = 8.0
# Zero-initialized weights get too little gradient to compete with the bias, which would then just fit document length.
_FIRST_WEIGHT, _FIRST_BIAS = 3.0, -8.0
_N_STEPS = 300
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Sentences:
    """Sentence boundaries and features for a batch of texts.

    Sentence ``s`` runs from word ``firsts[s]`` up to the next sentence's first word and belongs to text ``owners[s]``.
    ``features[i]`` is the hash of a word or stem that occurs in sentence ``places[i]``.
    """

    words: TokenizedTexts
    firsts: np.ndarray
    owners: np.ndarray
    features: np.ndarray
    places: np.ndarray

    def character_spans(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        words = self.words
        last_words = (
            np.append(self.firsts, len(self.words.starts))[sentence_ids + 1] - 1
        )
        byte_offsets = np.stack(
            [
                words.offsets[self.owners[sentence_ids]],
                words.starts[self.firsts[sentence_ids]],
                words.ends[last_words],
            ]
        )
        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(byte_class_mask(words.data, _UTF8_CONTINUATION_BYTES)),
            byte_offsets,
        )
        return char_offsets[1:] - char_offsets[0]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model in which a sentence's logit is ``bias`` plus the ``weights`` of the ``features`` it contains."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at newlines and at ``.``, ``!`` or ``?`` followed by whitespace, and extract sentence features."""
    words = split_words(texts, ALPHANUMERIC)
    is_break = np.frombuffer(words.data, np.uint8) == ord("\n")
    is_break[1:] |= (
        byte_class_mask(words.data, _SENTENCE_TERMINATORS)[:-1]
        & ~byte_class_mask(words.data, NOT_SPACE)[1:]
    )
    is_first_word = np.zeros(len(words.starts) + 1, bool)
    is_first_word[
        np.append(0, np.searchsorted(words.starts, np.flatnonzero(is_break)))
    ] = True
    first_words = np.flatnonzero(is_first_word[:-1])
    word_to_sentence = np.cumsum(is_first_word[:-1]) - 1

    features = [words.hashes()]
    sentence_ids = [word_to_sentence]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        # Invert the hash so a stem doesn't collide with a whole word of the same spelling.
        features.append(
            ~hash_byte_ranges(
                words.data, words.starts[long_words], words.starts[long_words] + length
            )
        )
        sentence_ids.append(word_to_sentence[long_words])
    return Sentences(
        words,
        first_words,
        words.owners[first_words],
        np.concatenate(features),
        np.concatenate(sentence_ids),
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> ToxicityModel:
    """Fit a model on a sample, limited by ``bound``, of the ``(doc_id, text)`` rows that have a ``(doc_id, toxic)`` label.

    Null labels are ignored and ids are deduplicated. If there are no toxic examples, all scores are near zero.
    """
    sample = sample_labelled_texts(docs, labels, "toxic", bound)
    batches = list(slice_batches(sample.to_batches()))
    is_toxic = sample["label"].to_numpy() > 0
    llr = _select_toxic_features(batches, is_toxic)
    features = llr.index.to_numpy(np.uint64)
    penalties = _L1_PENALTY / llr.to_numpy() ** 2

    empty = np.empty(0, np.int64)
    parts = [(empty, empty, empty)]
    n_sentences = 0
    n_texts = 0
    for batch in batches:
        sentences = split_sentences(batch["text"])
        feature_ids, sentence_ids = _find_feature_occurrences(sentences, features)
        parts.append(
            (feature_ids, sentence_ids + n_sentences, sentences.owners + n_texts)
        )
        n_sentences = n_sentences + len(sentences.owners)
        n_texts = n_texts + len(batch)
    feature_ids, sentence_ids, text_ids = map(np.concatenate, zip(*parts, strict=True))
    return ToxicityModel(
        features,
        *_fit_weights(feature_ids, sentence_ids, text_ids, is_toxic, penalties),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each ``(doc_id, text)`` row, returning ``doc_id``, ``score``, ``n_sentences`` and ``offending``.

    ``offending`` lists the sentences that reach ``threshold``, or the top-scoring sentence if the document only
    reaches it in aggregate, as ``(start, end, score)`` in code points from first to last word. Null texts and texts
    without words have no sentences and score zero. Duplicate rows and rows with null ids each produce an output row.

    Texts are never truncated, and peak memory can reach 50x the text size. Noisy-OR gives every sentence a nonzero
    probability, so a clean text with tens of thousands of sentences can reach the threshold through length alone.
    Its single offending sentence then scores far below the threshold; for books, filter on that score instead.
    """

    def score_batch(texts: pa.Array) -> list:
        sentences = split_sentences(texts)
        text_ids, (feature_ids, sentence_ids) = (
            sentences.owners,
            _find_feature_occurrences(sentences, model.features),
        )
        logits = model.bias + np.bincount(
            sentence_ids, model.weights[feature_ids], len(text_ids)
        )
        doc_scores = 1 - np.exp(
            -np.bincount(text_ids, np.logaddexp(0, logits), len(texts))
        )

        probs = sigmoid(logits)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, text_ids, probs)
        flagged = np.flatnonzero(
            (doc_scores[text_ids] >= threshold)
            & (probs >= np.minimum(max_probs[text_ids], threshold))
        )
        starts, ends = sentences.character_spans(flagged)
        spans = pa.StructArray.from_arrays(
            [starts, ends, probs[flagged]], ["start", "end", "score"]
        )
        offending = pa.ListArray.from_arrays(
            np.searchsorted(text_ids[flagged], np.arange(len(texts) + 1)), spans
        )
        return [doc_scores, np.bincount(text_ids, minlength=len(texts)), offending]

    offending_schema = "offending array<struct<start: long, end: long, score: double>>"
    return map_texts(
        docs, score_batch, f"score double, n_sentences long, {offending_schema}"
    )


def _find_feature_occurrences(
    sentences: Sentences, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (feature index, sentence index) pairs as two parallel arrays."""
    feature_ids = pd.Index(features).get_indexer(sentences.features)
    matched = np.flatnonzero(feature_ids >= 0)
    packed_pairs = pd.unique(feature_ids[matched] << 32 | sentences.places[matched])
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _select_toxic_features(
    batches: list[pa.RecordBatch], is_toxic: np.ndarray
) -> pd.Series:
    """Return the log-likelihood ratios of features overrepresented in toxic texts, controlling for text length."""
    if not is_toxic.any():
        return pd.Series(dtype=float)
    batch_counts = []
    for batch in batches:
        sentences = split_sentences(batch["text"])
        text_ids = sentences.owners[sentences.places]
        unique_indices, _ = distinct(sentences.features + text_ids.view(np.uint64))
        in_toxic_text = pd.Series(
            batch["label"].to_numpy()[text_ids[unique_indices]] > 0,
            sentences.features[unique_indices],
        )
        batch_counts.append(in_toxic_text.groupby(level=0).agg(["sum", "size"]))
    counts = pd.concat(batch_counts).groupby(level=0).sum()
    n_toxic, n_texts = counts["sum"], counts["size"]
    base_rate = (n_toxic.sum() + 0.5) / (n_texts.sum() + 1)
    toxic_rate = (n_toxic / n_texts).clip(1e-9, 1 - 1e-9)
    llr = n_toxic * np.log(toxic_rate / base_rate) + (n_texts - n_toxic) * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return llr[(toxic_rate > base_rate) & (llr >= _MIN_EVIDENCE)]


def _fit_weights(
    feature_ids: np.ndarray,
    sentence_ids: np.ndarray,
    text_ids: np.ndarray,
    is_toxic: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimize document-level cross-entropy plus an L1 penalty. Featureless sentences are reduced to a count per document."""
    active_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
    n_featureless = np.bincount(
        np.delete(text_ids, active_sentences), minlength=len(is_toxic)
    )
    text_ids = text_ids[active_sentences]
    weights = np.full(len(penalties), _FIRST_WEIGHT)
    bias = np.array([_FIRST_BIAS])
    optimizer = Adam({"weights": weights, "bias": bias})
    for step in range(_N_STEPS):
        logits = bias + np.bincount(sentence_ids, weights[feature_ids], len(text_ids))
        # A document's hazard is the negative log probability that it is clean.
        hazards = np.bincount(
            text_ids, np.logaddexp(0, logits), len(is_toxic)
        ) + n_featureless * np.logaddexp(0, bias)
        grad_hazards = np.where(
            is_toxic, -1 / np.expm1(np.clip(hazards, 1e-12, 50)), 1.0
        )
        grad_logits = grad_hazards[text_ids] * sigmoid(logits)
        gradients = {
            "weights": np.bincount(feature_ids, grad_logits[sentence_ids], len(weights))
            + penalties,
            "bias": grad_logits.sum() + (grad_hazards @ n_featureless) * sigmoid(bias),
        }
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / _N_STEPS))
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
