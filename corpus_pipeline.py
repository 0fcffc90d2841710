"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, redaction, sampling.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. Stages read the columns
of ``documents``; the last also uses ``topic`` if present, and other columns are ignored. All columns are nullable, and
empty input gives empty output. Texts are never truncated, so each must fit in a single task, which may need up to 50
times the text size in memory. If the session has no Arrow batch size configured, a small default is set.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from fluebook.llm.corpus import COLUMNS, read_table
from fluebook.llm.credentials import redact_secrets
from fluebook.llm.filters import (
    remove_contaminated_docs,
    filter_by_quality,
    remove_near_duplicates,
)
from fluebook.llm.mixing import draw_mixture, fit_mixture
from fluebook.llm.topics import train_topic_model, with_tokens_and_topic
from fluebook.operators.lineage import scratch_space
from fluebook.session import set_default_arrow_batch_size
from fluebook.sources.commits import atomic_publish

DOCUMENT_COLUMNS = COLUMNS["documents"]

_log = logging.getLogger("fluebook.llm.pipeline")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outside the perplexity range for their language.

    Duplicate rows are all kept or all dropped. Texts are scored by per-byte perplexity regardless of length.
    """
    set_default_arrow_batch_size(spark)
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. If that row has duplicates, only one copy is kept.

    Fingerprints use all shingles of a text, regardless of its length.
    """
    set_default_arrow_batch_size(spark)
    return remove_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter.

    Duplicate rows are all kept or all dropped. A single match anywhere in the text drops the entire document.
    """
    set_default_arrow_batch_size(spark)
    return remove_contaminated_docs(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any rows, and recompute ``n_chars`` where the text changed.

    Duplicate rows are masked identically. Run time is linear in text length, regardless of the number of secrets.
    """
    masked = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("digest"))
    )
    n_chars = when(xxhash64("text") == col("digest"), col("n_chars")).otherwise(
        length("text")
    )
    return masked.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic. Null is treated as a separate category.

    Adds ``n_tokens``, ``topic`` and ``probability`` to the sampled rows. Duplicate rows are counted separately but
    sampled together. All tokens of a text are counted, and documents are never partially sampled.
    """
    set_default_arrow_batch_size(spark)
    topic_model = train_topic_model(docs)
    mixture = fit_mixture(with_tokens_and_topic(docs, ("source", "lang"), topic_model))
    return (
        draw_mixture(
            with_tokens_and_topic(docs, DOCUMENT_COLUMNS, topic_model), mixture
        )
        .filter("drawn")
        .drop("drawn")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet directory named after it, which the next stage reads.

    After the last stage, all outputs are published atomically to ``out_dir`` and supersede those of earlier runs.
    A stage's intermediate tables and models are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with atomic_publish(spark, out_dir) as run_dir:
        for name, stage in STAGES:
            with scratch_space(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
            docs = spark.read.parquet(f"{run_dir}/{name}")
            _log.info("Wrote %s/%s", run_dir, name)
    return docs
