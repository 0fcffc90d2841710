"""Tests for raking against hand-computed tables, and for sampling against the target shares."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fluebook.llm.mixing import MARGINS, Margin, draw_mixture, fit_mixture
from fluebook.llm.queries import source_mixture
from fluebook.llm.topics import train_topic_model, with_tokens_and_topic
from tests.comparing import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)


def table(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, source string, lang string, n_tokens long"
    )


def probabilities(docs, margins, token_share):
    probability_by_id = collect_by_key(
        draw_mixture(docs, fit_mixture(docs, margins, token_share)),
        "doc_id",
        "probability",
    )
    return [probability_by_id[doc_id] for doc_id in sorted(probability_by_id)]


def shares(df, column, tokens_expr):
    sums = collect_by_key(
        df.groupBy(column).agg(expr(f"{tokens_expr} AS tokens")), column, "tokens"
    )
    return {category: value / sum(sums.values()) for category, value in sums.items()}


def test_raking_matches_both_margins_and_preserves_odds_ratio(spark):
    docs = table(
        spark, [("a", "x", 800), ("a", "y", 200), ("b", "x", 100), ("b", "y", 100)]
    )
    margins = [Margin("source", {"a": 1, "b": 1}), Margin("lang", exponent=0)]
    assert probabilities(docs, margins, 0.1) == pytest.approx(
        [40 / 800, 20 / 200, 20 / 100, 40 / 100]
    )


def test_undersized_category_is_fully_sampled_and_unlisted_category_is_excluded(spark):
    docs = table(
        spark,
        [
            ("a", "x", 700),
            (None, "x", 100),
            ("c", "x", 200),
            ("a", "x", None),
            ("a", "x", -5),
        ],
    )
    margins = [Margin("source", {"a": 1, "": 1, "absent": 5})]
    docs = with_clashing_columns(docs, "probability", "drawn", "name0", "number0")
    assert probabilities(docs, margins, 0.45) == pytest.approx([0.5, 1, 0, 0.5, 0.5])


def test_distributed_raking_matches_in_memory_raking(spark, as_if_huge):
    docs = table(
        spark,
        [
            ("a", "x", 800),
            ("a", "y", 200),
            ("b", "x", 100),
            ("b", "y", 100),
            ("c", "x", 0),
        ],
    )
    margins = [Margin("source"), Margin("lang", exponent=0)]
    mixtures = [
        fit_mixture(docs, margins, 0.2, 0.02, in_memory_bytes=limit)
        for limit in (10**6, 0)
    ]
    in_memory, distributed = (
        collect_by_key(draw_mixture(docs, mixture), "doc_id", "probability")
        for mixture in mixtures
    )
    assert distributed == pytest.approx(in_memory)
    assert mixtures[1].miss == pytest.approx(mixtures[0].miss)


def test_contradictory_targets_are_reported(spark, caplog):
    docs = table(spark, [("a", "x", 500), ("b", "y", 500)])
    mixture = fit_mixture(
        docs, [Margin("source", {"a": 9, "b": 1}), Margin("lang", {"x": 1, "y": 9})]
    )
    assert mixture.miss == pytest.approx(0.8)
    assert "cannot all be met" in caplog.text


def test_sampling_meets_targets_and_is_independent_of_partitioning(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', string(id % 7)) AS source",
        "if(id % 5 = 0, 'x', 'y') AS lang",
        "id % 90 AS n_tokens",
    )
    mixture = fit_mixture(
        docs, [Margin("source", exponent=0), Margin("lang", {"x": 2, "y": 3})], 0.4
    )
    sampled_df = draw_mixture(docs, mixture).filter("drawn")
    assert list(
        shares(sampled_df, "source", "sum(n_tokens)").values()
    ) == pytest.approx([1 / 8] * 8, abs=0.01)
    assert shares(sampled_df, "lang", "sum(n_tokens)") == pytest.approx(
        {"x": 0.4, "y": 0.6}, abs=0.01
    )
    assert sorted(
        draw_mixture(docs.repartition(5), mixture).filter("drawn").collect()
    ) == sorted(sampled_df.collect())


def test_job_calibrates_sample_data_to_temperature_scaled_margins(spark, medium_data):
    result = source_mixture(spark, medium_data)
    totals = result.selectExpr(
        "count(*)", "sum(probability * n_tokens) / sum(n_tokens)"
    ).first()
    assert totals == pytest.approx((1000, 0.5))
    for margin in MARGINS[:2]:
        target_shares = shares(
            result, margin.column, f"pow(sum(n_tokens), {margin.exponent})"
        )
        assert shares(
            result, margin.column, "sum(probability * n_tokens)"
        ) == pytest.approx(target_shares, abs=1e-5)


def test_raking_with_three_margins_matches_numpy_reference(spark):
    tokens = np.random.default_rng(0).integers(50, 1000, (4, 3, 5))
    weights = tokens.astype(float)
    for axis, margin in [*enumerate(MARGINS)] * 100:
        other_axes = tuple({0, 1, 2} - {axis})
        targets = tokens.sum(other_axes, keepdims=True) ** margin.exponent
        weights *= (
            0.2
            * tokens.sum()
            * targets
            / targets.sum()
            / weights.sum(other_axes, keepdims=True)
        )
    rows = [
        (doc_id, *cell, int(tokens[cell]))
        for doc_id, cell in enumerate(np.ndindex(tokens.shape))
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, source int, lang int, topic int, n_tokens long"
    )
    assert probabilities(docs, MARGINS, 0.2) == pytest.approx(
        (weights / tokens).ravel().tolist()
    )


def test_topic_model_recovers_synthetic_topics_across_two_languages(spark):
    rng = random.Random(0)
    alphabets = {"en": "aeinorst", "de": "bcdfghuz"}
    true_topics = rng.choices(range(5), [5, 3, 2, 1, 1], k=600)
    langs = rng.choices(list(alphabets), k=600)
    terms = [
        " ".join(f"subject{true_topic}term{rng.randrange(30)}" for _ in range(40))
        for true_topic in true_topics
    ]
    docs = documents(
        spark,
        [
            f"{generate_prose(n, 150, alphabets[langs[n]])} {terms[n]}"
            for n in range(600)
        ],
        langs=langs,
    )
    topics = collect_by_key(
        with_tokens_and_topic(docs, ["doc_id"], train_topic_model(docs, n_topics=5)),
        "doc_id",
        "topic",
    )
    assert (
        len({(true_topics[doc_id], topic) for doc_id, topic in topics.items()})
        == len(set(topics.values()))
        == 5
    )


def test_existing_topic_column_is_preserved(spark):
    docs = documents(spark, ["two words", None]).selectExpr(
        "*", "if(doc_id = 0, 'law', null) AS topic"
    )
    result = with_tokens_and_topic(docs, ["doc_id"], train_topic_model(docs))
    assert collect_by_key(result, "doc_id", "n_tokens", "topic") == {
        0: (2, "law"),
        1: (0, None),
    }


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    texts = [
        "Turbine a turbine too",
        "turbine",
        "tiedup evenly",
        "evenly tiedup",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark, texts, langs=[None] * len(texts), sources=[None] * len(texts)
    )
    docs = with_clashing_columns(docs.union(docs), "sketch", "background", "vec_id")
    profiles_df = with_tokens_and_topic(
        docs, ("doc_id", "source", "lang"), train_topic_model(docs)
    )
    result = draw_mixture(profiles_df, fit_mixture(profiles_df))
    actual = collect_by_key(result.distinct(), "doc_id", "n_tokens", "topic")
    assert result.count() == 2 * len(texts)
    assert (actual[0], actual[2], actual[4]) == (
        (4, actual[1][1]),
        actual[3],
        (0, None),
    )
    assert (
        draw_mixture(profiles_df.limit(0), fit_mixture(profiles_df.limit(0))).count()
        == 0
    )
