"""Test benchmark overlap detection against a brute-force search over every window."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from fluebook.llm import winnowing
from fluebook.llm.queries import benchmark_contamination
from fluebook.llm.winnowing import find_benchmark_overlap
from tests.comparing import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    load_sample_texts,
    with_clashing_columns,
)


def reference_tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_overlap(texts, items):
    inverted_index = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            inverted_index[words[start : start + 10]].add(item_id)
    results = {}
    for doc_id, text in texts.items():
        words = reference_tokenize(text)
        matched_positions = set()
        matched_windows = set()
        for length in {len(window) for window in inverted_index}:
            for start in range(len(words) - length + 1):
                if (window := words[start : start + length]) in inverted_index:
                    matched_positions.update(range(start, start + length))
                    matched_windows.add(window)
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(set().union(*map(inverted_index.get, matched_windows))),
        )
    return results


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_job_matches_brute_force_on_sample_data(spark, medium_data):
    items = spark.read.parquet(f"{medium_data}/benchmark.parquet").collect()
    expected = {}
    for doc_id, (n_words, n_hit, ids) in reference_overlap(
        load_sample_texts(spark, medium_data), items
    ).items():
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected[doc_id] = (n_words, n_hit, len(ids), digest, n_hit > 0)
    actual = benchmark_contamination(spark, medium_data)
    assert collect_by_key(actual, *actual.columns) == expected
    assert any(row[-1] for row in expected.values())


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_tied_hashes_short_items_and_edge_case_texts_match_brute_force(
    spark, as_if_huge, gram_words
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)),
    ]
    passages = [
        " ".join(rng.choices("ab", k=length)) for length in (7, 8, 9, 10, 11, 25, 40)
    ]
    items = list(
        enumerate(
            [*passages, None, "", "?!", "ONE", "two, words", "again " * 500, "漢字 🙂"]
        )
    )
    docs = with_clashing_columns(documents(spark, texts), "item_id", "spans", "n_words")
    actual = find_benchmark_overlap(
        docs, benchmark(spark, items + items[:3]), gram_words=gram_words
    )
    assert collect_by_key(
        actual, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_overlap(dict(enumerate(texts)), items)


def test_span_requires_ten_consecutive_matching_words(spark):
    texts = [
        "x B, c d e f g h i j K! y a b c d e f g h i j k l",
        "a b c d e f g h i x k l",
    ]
    docs = documents(spark, [*texts, texts[0], texts[0]], ids=[1, 1, 1, None])
    rows = find_benchmark_overlap(
        docs, benchmark(spark, [(None, "a b c d e f g h i j k l")])
    ).collect()
    actual = sorted(
        (
            (row.doc_id, [tuple(span) for span in row.spans], row.item_ids)
            for row in rows
        ),
        key=repr,
    )
    spans = [(1, 11), (12, 24)]
    assert actual == [(1, spans, []), (1, spans, []), (1, [], []), (None, spans, [])]


@pytest.mark.parametrize("n_items", [2_000, 20_000])
def test_shared_item_prefix_does_not_cause_join_explosion(spark, monkeypatch, n_items):
    prefix = "answer the following question with a single word and do not explain"
    items = [
        (item_id, f"{prefix} what is q{item_id} then") for item_id in range(n_items)
    ]
    texts = {
        0: " ".join(text for _, text in items),
        1: prefix,
        2: "word and do not explain what is q7 then",
    }
    joined_dfs = []
    original_join = winnowing.lookup_join
    monkeypatch.setattr(
        winnowing,
        "lookup_join",
        lambda *args: joined_dfs.append(df := original_join(*args)) or df,
    )
    actual = find_benchmark_overlap(
        documents(spark, list(texts.values())), benchmark(spark, items)
    )
    assert collect_by_key(
        actual, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_overlap(texts, items)
    assert max(df.count() for df in joined_dfs) < 30 * n_items


def test_empty_inputs(spark):
    assert (
        find_benchmark_overlap(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert collect_by_key(
        find_benchmark_overlap(documents(spark, ["a b"]), benchmark(spark, [])),
        "n_words",
        "n_hit",
    ) == {2: 0}
