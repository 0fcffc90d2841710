"""Filter documents with heuristic rules and per-language perplexity bounds.

The Kneser-Ney model is trained only on documents that pass count-based prose heuristics, so it does not
fit the corpus's own junk. The model is byte-level: it works for any script and, unlike a word-level model,
cannot memorize a document, which would push heavily duplicated documents below the lower bound.
Text above its language's upper bound is garbled or foreign; text below the lower bound is boilerplate or repetitive.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log10,
    struct,
)

from fluebook.functions.columns import aliased_columns
from fluebook.llm.batches import SLICE_BYTES, map_texts
from fluebook.llm.kneser_ney import BYTE_ALPHABET, train_model
from fluebook.llm.text_measures import METRIC_COLUMNS, compute_text_metrics
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize, materialize_as_table

# Quantiles are estimated from a log-scale histogram of all prose documents, with this many bins per power of ten.
_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy to pass the quality filter.

    A language's lower bound is the ``low_quantile`` of its prose perplexities divided by ``tolerance``, and its upper
    bound is the ``1 - tail`` quantile times ``tolerance``. The low end is trimmed more, because boilerplate passes as
    prose and would otherwise set the bound itself, but not so much that heavy duplication alone puts a text below it.
    Each language's bounds are shrunk toward the global bounds, which carry the weight of ``pooled_docs`` documents,
    so rare languages rely on the global estimate and shift smoothly to their own as their document count grows.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    prose_symbols_per_word: float = 0.1
    prose_capital_share: float = 0.3
    order: int = 5
    low_quantile: float = 0.05
    tail: float = 0.01
    tolerance: float = 2.0
    pooled_docs: float = 10

    def fail_base(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of texts that are too short or too repetitive, regardless of perplexity."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeated_percent * n_words
        )

    def look_like_prose(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of prose-like texts, which are used to fit the model and the perplexity bounds."""
        has_few_symbols = (
            metrics["n_symbols"] <= self.prose_symbols_per_word * metrics["n_words"]
        )
        has_few_capitals = (
            metrics["n_capitals"] <= self.prose_capital_share * metrics["word_chars"]
        )
        return has_few_symbols & has_few_capitals & ~self.fail_base(metrics)


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Apply the quality rules to each ``(doc_id, text, lang)`` row.

    Returns ``doc_id``, the ``METRIC_COLUMNS``, ``base_failed``, ``kept``, per-byte ``perplexity``, and the inclusive
    bounds ``lowest`` and ``highest``. If no document qualifies as prose, the bounds are null and only the base rules
    apply. Null text is treated as empty and fails the base rules. A null language forms its own group.
    Every input row is counted and produces one output row, including duplicates and rows with null ids.
    Texts are never truncated, and working memory can reach 50 times the size of a text.
    """
    model = train_model(
        docs,
        BYTE_ALPHABET,
        rules.order,
        is_wanted=lambda texts: rules.look_like_prose(compute_text_metrics(texts)),
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        metrics, (symbols, offsets) = compute_text_metrics(texts), BYTE_ALPHABET.encode(
            texts
        )
        perplexity = 10 ** (
            -model.log10_probabilities(symbols, offsets) / (np.diff(offsets) + 1)
        )
        return [
            *map(metrics.get, METRIC_COLUMNS),
            rules.fail_base(metrics),
            rules.look_like_prose(metrics),
            perplexity,
        ]

    schema_fields = [
        *(f"{name} long" for name in METRIC_COLUMNS),
        "base_failed boolean",
        "is_prose boolean",
        "perplexity double",
    ]
    # Wrap the language in a struct to make the join key null-safe.
    texts = docs.select("doc_id", struct("lang").alias("language"), "text")
    scored_df = map_texts(
        texts,
        score_batch,
        ", ".join(schema_fields),
        ("doc_id", "language"),
        slice_bytes=2 * SLICE_BYTES,
    )
    with_bounds_df = _with_perplexity_bounds(materialize_as_table(scored_df), rules)
    is_kept = expr(
        "NOT base_failed AND nvl(perplexity BETWEEN lowest AND highest, true) AS kept"
    )
    return with_bounds_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        is_kept,
        "perplexity",
        "lowest",
        "highest",
    )


def _with_perplexity_bounds(scored_df: DataFrame, rules: QualityRules) -> DataFrame:
    binned_df = scored_df.filter("is_prose").select(
        explode(array("language", lit(None))).alias("language"),
        floor(log10("perplexity") * _BINS_PER_DECADE).alias("bin"),
    )
    language_window = Window.partitionBy("language")
    histogram = binned_df.groupBy("language", "bin").count()
    histogram = histogram.withColumns(
        {
            "through": F.sum("count").over(language_window.orderBy("bin")),
            "n_docs": F.sum("count").over(language_window),
        }
    )
    agg_exprs = {
        "n_docs": "max(n_docs)",
        "low_bin": f"min(bin) FILTER (WHERE through > {rules.low_quantile} * n_docs)",
        "high_bin": f"max(bin) FILTER (WHERE n_docs - through + `count` > {rules.tail} * n_docs) + 1",
    }
    quantiles_df = materialize(
        histogram.groupBy("language").agg(*aliased_columns(agg_exprs))
    )
    global_quantiles = quantiles_df.filter("language IS NULL").first()
    language_weight = col("n_docs") / (col("n_docs") + rules.pooled_docs)

    def compute_smoothed_quantile(bin_col: str) -> Column:
        global_bin = lit(global_quantiles[bin_col] if global_quantiles else None).cast(
            "double"
        )
        return 10 ** (
            coalesce(
                global_bin + language_weight * (col(bin_col) - global_bin), global_bin
            )
            / _BINS_PER_DECADE
        )

    bounds = {
        "lowest": compute_smoothed_quantile("low_bin") / rules.tolerance,
        "highest": compute_smoothed_quantile("high_bin") * rules.tolerance,
    }
    return lookup_join(scored_df, quantiles_df, ["language"], "left").withColumns(
        bounds
    )
