"""Test quality metrics and perplexity against pure-Python references, and filtering by perplexity thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fluebook.llm.quality_rules import QualityRules, evaluate_quality
from fluebook.llm.queries import quality_verdicts
from tests.comparing import collect_by_key
from tests.llm.plain_kneser_ney import ReferenceModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
    with_clashing_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_job_matches_reference_metrics_and_quality_labels(spark, medium_data):
    verdicts = quality_verdicts(spark, medium_data)
    texts = load_sample_texts(spark, medium_data)
    assert collect_by_key(verdicts, "doc_id", *METRIC_COLUMNS) == {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }
    labelled = verdicts.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.1


def test_edge_case_texts_and_base_rule_boundaries(spark, as_if_huge):
    def make_text(n_words):
        return " ".join(f"w{i}" for i in range(n_words))

    texts = [
        make_text(9),
        make_text(10),
        f"{make_text(45)} {make_text(5)}",
        f"{make_text(44)} {make_text(5)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, langs=[None] * len(texts)), "kept", "language", "lowest"
    )
    actual = collect_by_key(evaluate_quality(docs), "doc_id", *METRIC_COLUMNS)
    assert actual == {
        doc_id: reference_metrics(text) for doc_id, text in enumerate(texts)
    }
    assert [actual[doc_id][-1] for doc_id in range(4)] == [True, False, False, True]


def test_perplexity_matches_reference_model_trained_on_prose(spark):
    clean_texts = [generate_prose(seed, 120) for seed in range(12)]
    texts = [
        *clean_texts,
        clean_texts[0].upper(),
        clean_texts[1].replace(" ", " | "),
        "é 🙂",
        "",
    ]
    model = ReferenceModel([text.encode() for text in clean_texts], 5, 257)
    expected = [
        10 ** (-model.score(text.encode()) / (len(text.encode()) + 1)) for text in texts
    ]
    actual = collect_by_key(
        evaluate_quality(documents(spark, texts)), "doc_id", "perplexity"
    )
    assert actual == pytest.approx(dict(enumerate(expected)))


def test_perplexity_thresholds_are_per_language(spark):
    def generate_noise(seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("bcdfghjk", k=7)) for _ in range(400))

    prose = [generate_prose(seed, 400) for seed in range(41)]
    noise = [generate_noise(seed) for seed in range(41)]
    texts = [prose[0], noise[0], prose[0], *prose[1:], *noise[1:]]
    langs = ["wild", "plain", "rare", *["plain"] * 40, *["wild"] * 40]
    rules = QualityRules(tail=0.05, tolerance=1.3)
    rows = {
        row.doc_id: row
        for row in evaluate_quality(
            documents(spark, texts, langs=langs), rules
        ).collect()
    }
    assert sorted(doc_id for doc_id, row in rows.items() if not row.kept) == [0, 1]
    assert rows[0].perplexity < rows[0].lowest
    assert rows[1].perplexity > rows[1].highest
    assert rows[2].lowest < rows[0].lowest and rows[2].highest > rows[1].highest


def test_lower_threshold_varies_smoothly_with_document_count(spark):
    counts = range(1, 31)
    texts = [generate_prose(seed, 150) for seed in range(1500)] + [
        generate_prose(0, 150, "bcdfghjk")
    ] * sum(counts)
    langs = ["common"] * 1500 + [
        f"rare {count:02}" for count in counts for _ in range(count)
    ]
    verdicts = evaluate_quality(
        documents(spark, texts, langs=langs), QualityRules(low_quantile=0.25)
    )
    lower_thresholds = collect_by_key(verdicts, "doc_id", "lowest")
    deltas = np.diff(
        np.log([lower_thresholds[langs.index(lang)] for lang in sorted(set(langs))[1:]])
    )
    assert (
        (deltas < 0).all()
        and (np.diff(deltas) > 0).all()
        and deltas[0] > deltas.sum() / 8
    )


def test_default_lower_threshold_rejects_boilerplate_but_not_prose(spark):
    boilerplate = (
        "We use cookies to improve your experience, analyse traffic and show personalised advertising. By clicking "
        "accept, you agree that our partners may store information on this device. Read the privacy policy for details."
    )
    texts = [
        generate_prose(seed, 200, "abcdefghijklmnop"[seed % 9 :]) for seed in range(480)
    ]
    verdicts = evaluate_quality(
        documents(spark, texts + [f"{boilerplate} {i}" for i in range(20)])
    ).collect()
    assert {row.doc_id for row in verdicts if not row.kept} == set(range(480, 500))
    assert all(
        row.perplexity < row.lowest and not row.base_failed
        for row in verdicts
        if not row.kept
    )


def test_heavily_duplicated_clean_text_is_not_rejected(spark):
    texts = [
        generate_prose(seed, 200, "abcdefghijklmnop"[seed % 9 :]) for seed in range(400)
    ]
    assert (
        evaluate_quality(documents(spark, texts + texts[:1] * 100))
        .filter("NOT kept")
        .isEmpty()
    )


def test_only_base_rules_apply_when_corpus_has_no_prose(spark):
    docs = documents(
        spark, [generate_prose(1, 40).upper()] * 2 + [None], ids=[1, 1, None]
    )
    rows = evaluate_quality(docs).select("doc_id", "kept", "lowest").collect()
    assert sorted(map(tuple, rows), key=repr) == [
        (1, True, None),
        (1, True, None),
        (None, False, None),
    ]
    assert evaluate_quality(documents(spark, [])).count() == 0
