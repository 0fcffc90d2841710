"""Jobs that run each operator with production settings on a directory of corpus tables.

Each job sets a small Arrow batch size unless the session already configures one. Operators never change the config.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fluebook.llm import quality_classifier, toxicity
from fluebook.llm.clustering import cluster_embeddings
from fluebook.llm.collocations import mine_collocations
from fluebook.llm.corpus import in_fold, read_table
from fluebook.llm.credentials import STRONG_KINDS, find_secrets
from fluebook.llm.html_templates import extract_main_text
from fluebook.llm.mixing import draw_mixture, fit_mixture
from fluebook.llm.perplexity import score_documents, train_word_model
from fluebook.llm.quality_rules import evaluate_quality
from fluebook.llm.repeats import remove_repeated_substrings
from fluebook.llm.simhash import find_near_duplicate_groups
from fluebook.llm.token_counts import build_trees, compute_edited_trees
from fluebook.llm.token_tree import Tokenizer
from fluebook.llm.topics import train_topic_model, with_tokens_and_topic
from fluebook.llm.winnowing import find_benchmark_overlap
from fluebook.operators.lineage import materialize_as_table
from fluebook.session import set_default_arrow_batch_size


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and whether it passes the base rules and its language's perplexity bounds."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(_read_input(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "perplexity", "lowest", "highest"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_input(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents."""
    docs = _read_input(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    model = train_word_model(docs.filter(~held_out))
    train_tokens = (
        lit(model.vocabulary.n_words + model.vocabulary.n_texts)
        .cast("long")
        .alias("train_tokens")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using its host's template."""
    return extract_main_text(_read_input(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    overlap = find_benchmark_overlap(
        _read_input(spark, data_dir, "documents"),
        _read_input(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic sentences, training on 80% of the labels."""
    docs = _read_input(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity(
        docs, _read_input(spark, data_dir, "labels").filter(~held_out)
    )
    toxic_spans = expr(
        "array_join(transform(offending, s -> concat_ws(':', s.start, s.`end`)), ',') AS offending"
    )
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        *_prediction_columns(held_out, toxicity.THRESHOLD), "n_sentences", toxic_spans
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is sampled into the mixture."""
    docs = _read_input(spark, data_dir, "documents", optional=["topic"])
    doc_features = materialize_as_table(
        with_tokens_and_topic(
            docs, ("doc_id", "source", "lang"), train_topic_model(docs)
        )
    )
    return draw_mixture(doc_features, fit_mixture(doc_features))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets and linked credential parts, with counts and a digest for ``STRONG_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def edited_token_counts(
    spark: SparkSession,
    data_dir: str,
    edits: DataFrame | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Count each edited document's tokens before and after applying ``edits`` (default: the ``document_edits`` table)."""
    docs = _read_input(spark, data_dir, "documents")
    tokenizer = Tokenizer.from_file(rank_file)
    edits = _read_input(spark, data_dir, "document_edits") if edits is None else edits
    return compute_edited_trees(
        build_trees(docs, tokenizer), edits, tokenizer
    ).selectExpr(
        "doc_id",
        "n_tokens_before",
        "n_tokens AS n_tokens_after",
        "n_edits",
        "bigint(char_sums[1]) AS n_chars_after",
        "n_chars_encoded",
        "sha2(text, 256) AS text_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with the byte-level classifier, training on 75% of the labels."""
    docs = _read_input(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    network = quality_classifier.train_quality_classifier(
        docs, _read_input(spark, data_dir, "labels").filter(~held_out)
    )
    return quality_classifier.score_quality(docs, network).select(
        _prediction_columns(held_out, quality_classifier.THRESHOLD)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings from each document, and return removal counts and a digest of the rest."""
    return remove_repeated_substrings(
        _read_input(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def top_collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return the top collocations per language, with counts for the phrase, its left and right parts, and all words."""
    ranked_df = mine_collocations(_read_input(spark, data_dir, "documents")).filter(
        col("rank") <= per_language
    )
    return ranked_df.withColumnsRenamed(
        {"n_phrase": "a", "n_left": "l", "n_right": "r", "n_words": "n"}
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with per-cluster and total inertia and a digest of the centroid.

    Inertia values that overflow a 64-bit integer are null.
    """
    clustering = cluster_embeddings(
        _read_input(spark, data_dir, "embeddings"),
        n_components=64,
        n_clusters=16,
        n_rounds=3,
    )
    clusters = clustering.clusters().select(
        "cluster",
        col("inertia").try_cast("long").alias("cluster_inertia"),
        F.sum("inertia")
        .over(Window.partitionBy(lit(0)))
        .try_cast("long")
        .alias("inertia"),
        expr(
            "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    columns = [*clustering.assignment.columns, *clusters.columns[1:]]
    return clustering.assignment.join(broadcast(clusters), "cluster").select(columns)


def _read_input(
    spark: SparkSession, data_dir: str, name: str, optional: Sequence[str] = ()
) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return read_table(spark, data_dir, name, optional)


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]
