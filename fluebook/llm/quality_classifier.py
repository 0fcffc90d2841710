"""Supervised document quality classification with a byte-level convolutional network."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fluebook.llm.batches import map_texts
from fluebook.llm.byte_network import ByteNetwork
from fluebook.llm.training import (
    DEFAULT_SAMPLE_LIMITS,
    Adam,
    SampleLimits,
    sample_labelled_texts,
)

THRESHOLD = 0.7
N_STEPS = 400

_BATCH_SIZE = 24
_LEARNING_RATE = 0.02


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    n_steps: int = N_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train on a sample, capped by ``limits``, of the ``(doc_id, text)`` rows that have a ``(doc_id, quality)`` label.

    Training runs for as many full epochs as are needed to reach ``n_steps`` steps.
    Null labels are ignored and duplicate ids are counted once. If there are no labels, every text scores 0.5.
    """
    sample = sample_labelled_texts(docs, labels, "quality", limits)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not len(sample):
        return network
    texts = sample["text"].cast(pa.large_binary()).to_pylist()
    is_positive = sample["label"].to_numpy() > 0
    n_epochs = math.ceil(n_steps * _BATCH_SIZE / len(texts))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(max(n_epochs, 1))]
    )
    batches, optimizer = np.array_split(
        shuffled_indices, math.ceil(len(shuffled_indices) / _BATCH_SIZE)
    ), Adam(vars(network))
    for step, batch in enumerate(batches):
        gradients = network.gradients([texts[i] for i in batch], is_positive[batch])
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / len(batches)))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is high quality, for each ``(doc_id, text)`` row.

    Null text is treated as empty. Every input row produces one output row, including duplicates and rows with null ids.
    Texts are never truncated, and working memory is a few times the size of a text.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [network.probabilities(texts.cast(pa.large_binary()).to_pylist())]

    return map_texts(docs, score_batch, "score double")
