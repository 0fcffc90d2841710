"""Tests for the toxicity and quality classifiers on held-out labels and edge cases. Toxic texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fluebook.llm.byte_network import (
    CHUNK_WINDOWS,
    FILTER_WIDTH,
    ByteNetwork,
    split_into_chunks,
)
from fluebook.llm.quality_classifier import score_quality, train_quality_classifier
from fluebook.llm.queries import quality_scores, toxicity_scores
from fluebook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from fluebook.llm.training import SampleLimits, sample_labelled_texts
from fluebook.llm.words import hash_byte_ranges
from tests.comparing import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    assign_fold,
    lower_ascii,
    generate_prose,
    with_clashing_columns,
)

CLASSIFIERS = {
    "toxic": (train_toxicity, score_toxicity),
    "quality": (
        lambda docs, labels: train_quality_classifier(docs, labels, n_steps=5),
        score_quality,
    ),
}


def make_labels(spark, label_column, rows):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_column} int")


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "held_fold", "threshold", "accuracy"),
    [
        (toxicity_scores, "toxic", 5, 0, 0.5, 0.95),
        (quality_scores, "quality", 4, 2, 0.7, 0.97),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_data, tmp_path, job, label, n_folds, held_fold, threshold, accuracy
):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    results = collect_by_key(
        job(spark, medium_data), "doc_id", "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in results.items():
        assert (held_out, predicted, 0 <= score <= 1) == (
            assign_fold(doc_id, n_folds) == held_fold,
            score >= threshold,
            True,
        )
    true_labels = collect_by_key(labels, "doc_id", label)
    assert (
        np.mean(
            [
                results[doc_id][2] == true_labels[doc_id]
                for doc_id in true_labels
                if results[doc_id][0]
            ]
        )
        >= accuracy
    )

    flip_expr = (
        f"if(crc32(string(doc_id)) % {n_folds} = {held_fold}, 1 - {label}, {label})"
    )
    flipped_labels = labels.selectExpr(
        "doc_id", f"{flip_expr} AS toxic", f"{flip_expr} AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{medium_data}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_scores = collect_by_key(job(spark, str(tmp_path)), "doc_id", "score")
    assert rerun_scores == pytest.approx(
        {doc_id: row[1] for doc_id, row in results.items()}, abs=1e-5
    )


def test_locates_toxic_sentence_from_document_level_labels(spark):
    texts = [
        f"{generate_prose(n, 60)}. {'You blockhead! ' * (n % 4 == 0)}{generate_prose(n + 500, 60)}"
        for n in range(120)
    ]
    labels = make_labels(spark, "toxic", ((n, int(n % 4 == 0)) for n in range(120)))
    model = train_toxicity(documents(spark, texts), labels)
    long_text = f"é 🙂 {generate_prose(1000, 20_000)}\nAh, you BLOCKHEAD! Fine."
    unseen_docs = documents(spark, ["é", long_text, generate_prose(1000, 20_000), None])
    results = collect_by_key(
        score_toxicity(unseen_docs, model), "doc_id", "score", "offending"
    )
    assert [long_text[start:end] for start, end, _ in results[1][1]] == [
        "Ah, you BLOCKHEAD"
    ]
    assert results[1][0] > 0.9 and results[2][0] < 0.5
    assert results[2][1] == [] and results[3] == (0.0, [])


def test_toxicity_matches_per_sentence_reference(spark):
    texts = [
        *(generate_prose(seed, 80).replace("e ", "e? ") for seed in range(20)),
        "a.b! É\n\nx",
        *EDGE_CASE_TEXTS,
    ]
    weights = {
        word.encode(): n % 7 / 3
        for n, word in enumerate(sorted(set(re.findall("[a-z]+", texts[0]))))
    }
    stem = max(weights, key=len)[:5]
    hashes = [
        hash_byte_ranges(word, np.array([0]), np.array([len(word)]))[0]
        for word in (*weights, stem)
    ]
    model = ToxicityModel(
        np.array([*hashes[:-1], ~hashes[-1]]), np.array([*weights.values(), 3.0]), -9.0
    )

    def reference_score(text):
        non_toxic_prob = 1.0
        for sentence in re.split(rb"\n|(?<=[.!?])\s", lower_ascii(text).encode()):
            if words := set(re.findall(rb"[a-z0-9\x80-\xff]+", sentence)):
                has_stem = any(word.startswith(stem) for word in words - {stem})
                non_toxic_prob /= 1 + math.exp(
                    -9 + sum(weights.get(word, 0) for word in words) + 3 * has_stem
                )
        return 1 - non_toxic_prob

    scores = collect_by_key(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    assert scores == pytest.approx(dict(enumerate(map(reference_score, texts))))


def test_combines_sentence_scores_with_noisy_or(spark):
    texts = ["dolt", "fine"] * 30
    labels = make_labels(
        spark, "toxic", ((n, int(n % 2 == 0 and n % 3 > 0)) for n in range(60))
    )
    model = train_toxicity(documents(spark, texts), labels)
    scores = collect_by_key(
        score_toxicity(documents(spark, ["dolt", "fine", "dolt. fine?\ndolt"]), model),
        "doc_id",
        "score",
    )
    assert scores[0] == pytest.approx(2 / 3, abs=0.05)
    assert 1 - scores[2] == pytest.approx((1 - scores[0]) ** 2 * (1 - scores[1]))


@pytest.mark.parametrize(
    "length",
    [
        FILTER_WIDTH,
        CHUNK_WINDOWS + FILTER_WIDTH - 1,
        CHUNK_WINDOWS + FILTER_WIDTH,
        9000,
    ],
)
def test_chunks_cover_each_window_exactly_once(length):
    text = bytes(np.random.default_rng(0).integers(0, 255, length, np.uint8))
    windows = [
        bytes(chunk[offset : offset + FILTER_WIDTH])
        for chunk in split_into_chunks(text)
        for offset in range(CHUNK_WINDOWS)
    ]
    expected = [
        text[offset : offset + FILTER_WIDTH]
        for offset in range(length - FILTER_WIDTH + 1)
    ]
    assert [window for window in windows if 255 not in window] == expected


def test_network_matches_reference_forward_pass(spark):
    rng = np.random.default_rng(2)
    net = ByteNetwork(
        *[
            rng.normal(0, 0.3, value.shape)
            for value in vars(ByteNetwork.untrained(rng)).values()
        ]
    )

    def reference_score(text):
        data, chunk_features = text.encode(), []
        for start in range(0, max(len(data) - FILTER_WIDTH + 1, 1), CHUNK_WINDOWS):
            windows = [
                data[start + offset :][:FILTER_WIDTH].ljust(FILTER_WIDTH, b"\xff")
                for offset in range(CHUNK_WINDOWS)
            ]
            pooled = np.max(
                [
                    net.embeddings[list(window)].ravel() @ net.filters
                    for window in windows
                ],
                axis=0,
            )
            chunk_features.append(np.tanh(pooled @ net.hidden + net.hidden_bias))
        doc_features = np.append(
            np.mean(chunk_features, axis=0), np.max(chunk_features, axis=0)
        )
        return 1 / (1 + math.exp(-doc_features @ net.output - net.output_bias[0]))

    texts = ["", "é", "x" * (CHUNK_WINDOWS + FILTER_WIDTH), generate_prose(1, 1500)]
    scores = collect_by_key(
        score_quality(documents(spark, texts), net), "doc_id", "score"
    )
    assert scores == pytest.approx(dict(enumerate(map(reference_score, texts))))


def test_training_completes_full_epoch_even_with_few_steps(spark, monkeypatch):
    texts = [f"text {n}" for n in range(100)]
    seen = Counter()
    monkeypatch.setattr(
        ByteNetwork,
        "gradients",
        lambda network, batch, labels: seen.update(batch) or {},
    )
    train_quality_classifier(
        documents(spark, texts),
        make_labels(spark, "quality", enumerate([1] * 100)),
        n_steps=2,
    )
    assert seen == Counter(text.encode() for text in texts)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {
        name: value.shape for name, value in vars(ByteNetwork.untrained(rng)).items()
    }
    params = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    texts = [generate_prose(1, 90).encode(), b"", b"ab" * 400]
    labels = np.array([1, 0, 0])

    def compute_loss(name, delta):
        probabilities = ByteNetwork(
            **params | {name: params[name] + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in ByteNetwork(**params).gradients(texts, labels).items():
        delta = rng.normal(0, 1e-7, shapes[name])
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-3, abs=0)


def test_sample_respects_limits_without_truncating_texts(spark):
    docs = documents(spark, ["x" * 10] * 50 + ["y" * 999])
    labels = make_labels(spark, "toxic", ((n, 1) for n in range(900)))
    assert (
        len(sample_labelled_texts(docs, labels, "toxic", SampleLimits(max_rows=7))) == 7
    )
    assert (
        sample_labelled_texts(docs, labels, "toxic", SampleLimits(max_bytes=45))[
            "text"
        ].to_pylist()
        == ["x" * 10] * 4
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_handles_edge_case_rows_and_empty_tables(spark, label):
    train, score = CLASSIFIERS[label]
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "one", "one"],
        ids=[*range(len(EDGE_CASE_TEXTS)), 3, None],
    )
    docs = with_clashing_columns(docs, "score", "label", "turn", label)
    labels = make_labels(
        spark, label, [*((n, n % 2) for n in range(10)), (3, 0), (10, None), (None, 1)]
    )
    for model in (
        train(docs, with_clashing_columns(labels, "text")),
        train(docs.limit(0), labels.limit(0)),
    ):
        rows = score(docs, model).collect()
        scores = {row.doc_id: row.score for row in rows}
        assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
            0 <= value <= 1 for value in scores.values()
        )
        assert (scores[0], scores[None]) == pytest.approx((scores[1], scores[3]))
        assert score(docs.limit(0), model).count() == 0
