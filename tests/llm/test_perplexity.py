"""Tests for the distributed word model against a reference Kneser-Ney model, and for its hash arrays and shuffle blocks."""

import math
import re
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fluebook.llm.exchange import FAN_OUT_CONFIG_KEY, Exchange
from fluebook.llm.hash_arrays import HashArrays, write_shard
from fluebook.llm.kneser_ney import END, START, UNKNOWN
from fluebook.llm.perplexity import score_documents, train_word_model
from fluebook.llm.queries import language_model_scores
from fluebook.llm.tallies import NgramCounts, to_shuffle_blocks, merge_counts_bounded
from tests.comparing import collect_by_key
from tests.llm.plain_kneser_ney import ReferenceModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    assign_fold,
    lower_ascii,
    generate_prose,
    load_sample_texts,
    with_clashing_columns,
)


def reference_tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def reference_scores(train_texts, texts, order):
    sequences = [reference_tokenize(text) for text in train_texts]
    counts = Counter(token for sequence in sequences for token in [*sequence, None])
    model = ReferenceModel(sequences, order, len(counts.keys() - {None}) + 2)
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    scores = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*reference_tokenize(text), None]]
        base_score = sum(
            math.log10((count + 0.5) / denominator) for count in token_counts
        )
        scores[doc_id] = pytest.approx(
            (
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                model.score(reference_tokenize(text)),
            ),
            rel=1e-9,
        )
    return scores


def collect_scores(result):
    return collect_by_key(
        result, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )


def test_job_matches_reference_model_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_data
):
    texts = load_sample_texts(spark, small_data)
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 5) != 1
    ]
    result = language_model_scores(spark, small_data)
    assert collect_scores(result) == reference_scores(train_texts, texts, 3)
    held_out = result.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if assign_fold(doc_id, 5) == 1
    }
    assert held_out[0].train_tokens == sum(
        len(reference_tokenize(text)) + 1 for text in train_texts
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (2, 4), (4, 100)])
def test_handles_edge_case_and_duplicate_texts_for_any_order_and_fan_out(
    spark, configure, monkeypatch, order, fan_out
):
    configure({FAN_OUT_CONFIG_KEY: fan_out})
    monkeypatch.setattr("fluebook.llm.tallies._ROWS_PER_MERGE", 30)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *(generate_prose(seed, 300) for seed in range(20)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 300),
        generate_prose(99, 300),
        "never seen before",
    ]
    model = train_word_model(
        documents(spark, train_texts, ids=[None] * len(train_texts)),
        order,
        tokens_per_shard=700,
    )
    result = score_documents(
        with_clashing_columns(documents(spark, texts), "score", "n_tokens"), model
    )
    assert collect_scores(result) == reference_scores(
        train_texts, dict(enumerate(texts)), order
    )


def test_conditional_probabilities_sum_to_one(spark):
    texts = [generate_prose(seed, 200) for seed in range(10)]
    model = train_word_model(documents(spark, texts))
    symbols, _ = model.vocabulary.encode(pa.array(texts))
    next_symbols = [*np.unique(symbols), END, UNKNOWN]
    for context in (
        [START, START],
        symbols[:2],
        [UNKNOWN, symbols[5]],
        [UNKNOWN, UNKNOWN],
    ):
        ngrams = np.array([[*context, symbol] for symbol in next_symbols]).T
        assert model.ngrams.probabilities(ngrams).sum() == pytest.approx(1)


@pytest.mark.parametrize("n_shards", [107, 10_700, 107_000, 20_000_000])
def test_shuffle_block_count_is_bounded_for_any_shard_count(spark, n_shards):
    counts = NgramCounts(
        np.random.default_rng(0).integers(0, 10**6, (3, 50_000)),
        np.ones((1, 50_000), np.int64),
    )
    exchange = Exchange.to(spark, n_shards)
    assert (
        len(to_shuffle_blocks(counts, exchange)[0]) < 400 and len(exchange.strides) <= 3
    )


def test_merge_peak_memory_does_not_grow_with_block_count(monkeypatch):
    monkeypatch.setattr("fluebook.llm.tallies._ROWS_PER_MERGE", 20_000)

    def measure_peak_bytes(n_blocks):
        tracemalloc.start()
        blocks = (
            NgramCounts(np.arange(2000)[None], np.ones((1, 2000), np.int64))
            for _ in range(n_blocks)
        )
        (merged,) = merge_counts_bounded(blocks, np.inf)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert merged.sums.tolist() == [[n_blocks] * 2000]
        return peak

    assert measure_peak_bytes(1000) < 1.2 * measure_peak_bytes(100)


def test_handles_empty_input(spark):
    model = train_word_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    assert collect_scores(
        score_documents(documents(spark, ["a"]), model)
    ) == reference_scores([], {0: "a"}, 3)


def test_hash_arrays_are_memory_mapped_in_place_or_from_fetched_copy(spark, tmp_path):
    keys = np.array([4 + 2**32, 2**64 - 1, 4], np.uint64)
    for _ in ("first attempt", "second attempt"):
        write_shard(
            tmp_path.as_uri(), 0, keys, np.array([[1, 2, 1], [2**40, 6, 2**40]])
        )
    table = HashArrays(tmp_path.as_uri(), 1, 1, 2)
    spark.sparkContext.addFile(str(tmp_path), recursive=True)
    with pytest.raises(FileNotFoundError):
        replace(table, folder=f"{table.folder}/unreachable", n_shards=2).lookup(keys)
    for variant in (
        table,
        replace(table, folder=f"hdfs://elsewhere/{tmp_path.name}", is_fetched=True),
    ):
        assert variant.lookup(
            np.array([4, 4 + 2**33, 2**64 - 1], np.uint64)
        ).tolist() == [[1, 2**40], [0, 0], [2, 6]]


@pytest.mark.parametrize("suffix_type", [np.uint32, np.uint64])
@pytest.mark.parametrize("n_keys", [1, 15, 16, 255, 256, 70_000])
def test_lookup_finds_only_stored_keys_for_any_shard_size(
    tmp_path, n_keys, suffix_type
):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, 2 * n_keys, np.uint64)
    # Skew a third of the keys into the first prefix bucket.
    keys[::3] &= ~np.uint64(0xFFF00000)
    values = np.arange(1, n_keys + 1)
    write_shard(tmp_path.as_uri(), 0, keys[:n_keys], values[None], suffix_type)
    actual = HashArrays(tmp_path.as_uri(), 1, 1, 1).lookup(keys)
    assert actual[:, 0].tolist() == [*values, *[0] * n_keys]
