"""Apply operator results as filters. Each function returns the retained rows with all their columns.

Only the keys of dropped rows are joined back, and they are broadcast if their measured size is small enough.
Rows with a null id, or with the same id but different texts, are each evaluated on their own content.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, struct

from fluebook.llm.corpus import row_key
from fluebook.llm.quality_rules import DEFAULT_RULES, QualityRules, evaluate_quality
from fluebook.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicate_groups
from fluebook.llm.winnowing import SPAN_WORDS, find_benchmark_overlap
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import measure


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts are dropped; duplicate rows get the same outcome."""
    keyed_docs = _with_row_key(docs, "text", "lang")
    rejected = evaluate_quality(
        keyed_docs.select("doc_id", "row.text", "row.lang"), rules
    ).filter("NOT kept")
    return _anti_join(keyed_docs, rejected).select("row.*")


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls first."""
    keyed_docs = _with_row_key(docs, "text")
    groups = find_near_duplicate_groups(
        keyed_docs.select("doc_id", "row.text"), shingle_words, max_distance
    )
    member_counts = (
        groups.filter("group_size > 1")
        .groupBy("doc_id", expr("doc_id = component_id AS leads"))
        .count()
    )
    duplicate_keys = measure(member_counts.filter("NOT leads OR count > 1"))
    deduplicated = lookup_join(keyed_docs, duplicate_keys, ["doc_id"], "left_anti")

    repeated_canonical_keys = measure(duplicate_keys.frame.filter("leads"))
    if repeated_canonical_keys.n_rows:
        canonical_copies = lookup_join(
            keyed_docs, repeated_canonical_keys, ["doc_id"], "left_semi"
        )
        deduplicated = deduplicated.union(
            canonical_copies.groupBy("doc_id").agg(
                min_by("row", col("row").cast("string"))
            )
        )
    return deduplicated.select("row.*")


def remove_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, span_words: int = SPAN_WORDS
) -> DataFrame:
    """Drop rows that share a span with the benchmark. Null and empty texts are kept; duplicate rows get the same outcome."""
    keyed_docs = _with_row_key(docs, "text")
    contaminated = find_benchmark_overlap(
        keyed_docs.select("doc_id", "row.text"), benchmark, span_words
    ).filter("n_hit > 0")
    return _anti_join(keyed_docs, contaminated).select("row.*")


def _with_row_key(docs: DataFrame, *content_columns: str) -> DataFrame:
    return docs.select(
        row_key(*content_columns).alias("doc_id"), struct("*").alias("row")
    )


def _anti_join(keyed_docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return lookup_join(
        keyed_docs, excluded.select("doc_id").distinct(), ["doc_id"], "left_anti"
    )
