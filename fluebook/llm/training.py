"""Shared classifier training utilities: size-limited sampling of labelled texts, and an optimizer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from fluebook.llm.batches import sanitize_text
from fluebook.operators.lineage import materialize_as_table
from fluebook.operators.ranking import top_k_rows


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the row count and total text bytes of a training sample."""

    max_rows: int = 10_000
    max_bytes: int = 32 << 20


DEFAULT_SAMPLE_LIMITS = SampleLimits()


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> pa.Table:
    """Collect untruncated ``(label, text)`` rows in order of hashed id until ``limits`` is reached.

    Labels that are null, have a null id or match no document are ignored. Duplicate ids are reduced to one
    row with the maximum label and the minimum text.
    """
    doc_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = top_k_rows(
        matched_labels, [xxhash64("doc_id"), "doc_id"], limits.max_rows, "turn"
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize_as_table(
        texts.groupBy("turn", "label").agg(F.min("text").alias("text"))
    )

    candidates = sample.withColumn("size", octet_length("text")).filter(
        col("size") <= limits.max_bytes
    )
    sizes = candidates.select("turn", "size").toArrow().sort_by("turn")
    overflow_ranks = sizes["turn"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > limits.max_bytes
    ]
    within_limit = (
        candidates.filter(col("turn") < int(overflow_ranks[0]))
        if len(overflow_ranks)
        else candidates
    )
    return within_limit.toArrow().sort_by("turn").select(["label", "text"])


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self._parameters, self._n_steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step using the given gradients."""
        self._n_steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
