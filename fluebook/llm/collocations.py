"""Collocation mining: find phrases that occur far more often than the frequencies of their parts would predict."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, desc, expr

from fluebook.llm.de_bruijn import SHARD_BYTES, build_graph
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import measure
from fluebook.operators.ranking import with_row_number

MAX_WORDS = 5
MIN_COUNT = 100

_SCORE_SQL = """(1000 * CAST(n_phrase AS decimal(19)) * CAST(n_words AS decimal(19)))
    div (CAST(n_left AS decimal(19)) * CAST(n_right AS decimal(19)))"""


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumption_percent: int = 100,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Rank, per ``lang``, the phrases of two to ``max_words`` words that occur at least ``min_count`` times.

    ``n_phrase`` is the phrase count and ``n_words`` is the language's total word count. Each split into two parts with
    counts ``n_left`` and ``n_right`` scores ``1000 * n_phrase * n_words // (n_left * n_right)``. The lowest ``score``
    is used, with ties going to the earliest split. A phrase is dropped if a longer frequent phrase contains it and has
    at least ``subsumption_percent`` percent of its count. ``rank`` orders by descending score, then descending count,
    then ``phrase`` in byte order.

    Tokenisation and segmentation follow :func:`build_graph`. Null texts are treated as empty and null languages as
    ``und``. Duplicate rows are counted separately, and empty input gives empty output. Each text needs about 30 times
    its size in memory.
    """
    counts = measure(build_graph(docs, max_words, min_count, shard_bytes).counts())
    candidates = counts.frame.filter("size(words) > 1")
    splits = _drop_subsumed_phrases(candidates, subsumption_percent).selectExpr(
        "lang",
        "words AS whole",
        "`count` AS n_phrase",
        "explode(sequence(1, size(words) - 1)) AS cut",
    )
    count_slices = {
        "n_left": "1, cut",
        "n_right": "cut + 1, size(whole)",
        "n_words": "1, 0",
    }
    for name, slice_args in count_slices.items():
        joined = lookup_join(
            splits.withColumn("words", expr(f"slice(whole, {slice_args})")),
            counts,
            ["lang", "words"],
        )
        splits = joined.withColumnRenamed("count", name).drop("words")
    min_score_split = expr(
        f"min(struct({_SCORE_SQL} AS score, cut, n_left, n_right)) AS weakest"
    )
    scored = splits.groupBy(
        "lang", array_join("whole", " ").alias("phrase"), "n_phrase", "n_words"
    ).agg(min_score_split)
    order = [desc("score"), desc("n_phrase"), "phrase"]
    ranked = with_row_number(
        scored.select("*", "weakest.*").drop("weakest"), order, "rank", by=["lang"]
    )
    return ranked.select(
        "lang", "rank", "phrase", "n_phrase", "n_left", "n_right", "n_words", "score"
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Drop phrases subsumed by a longer one. If any phrase subsumes them, so does one that is only one word longer."""
    subphrases_sql = """inline(array(
        struct(words, `count`, 0L AS n_longer),
        struct(slice(words, 1, size(words) - 1) AS words, 0L AS `count`, `count` AS n_longer),
        struct(slice(words, 2, size(words)) AS words, 0L AS `count`, `count` AS n_longer)))"""
    grouped = (
        candidates.selectExpr("lang", subphrases_sql)
        .filter("size(words) > 1")
        .groupBy("lang", "words")
    )
    max_counts = grouped.agg(
        F.max("count").alias("count"), F.max("n_longer").alias("n_longer")
    )
    return max_counts.filter(
        f"n_longer = 0 OR 100 * n_longer < {int(subsumption_percent)} * `count`"
    )
