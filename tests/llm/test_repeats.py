"""Test substring deduplication against a reference implementation that tracks every window seen."""

import hashlib
import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluebook.llm import repeats
from fluebook.llm.exchange import FAN_OUT_CONFIG_KEY
from fluebook.llm.heavy_keys import HeavyKeys
from fluebook.llm.queries import repeated_passages
from fluebook.llm.repeats import remove_repeated_substrings
from fluebook.llm.suffix_sort import sort_suffixes, compute_minimizers
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
    with_clashing_columns,
)


def reference_removal(texts, min_bytes):
    """Return the removed spans and remaining bytes of each text, processing the texts in order."""
    seen, results = set(), []
    for text in texts:
        data, removed = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                span_start = (
                    removed.pop()[0] if removed and removed[-1][1] >= start else start
                )
                removed.append((span_start, start + min_bytes))
            seen.add(window)
        offsets = [0, *[offset for span in removed for offset in span], len(data)]
        results.append(
            (
                removed,
                b"".join(
                    data[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
                ),
            )
        )
    return results


def run_removal(docs, *args):
    rows = remove_repeated_substrings(docs, *args).orderBy("doc_id").collect()
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


def make_skewed_corpus():
    """Build a corpus where a third of the texts are duplicates and most others share a long and a short passage."""
    passage = generate_prose(1, 60)
    line = generate_prose(2, 12)
    duplicate = generate_prose(3, 80)
    overlapping = [
        f"{generate_prose(n, 25)} {passage} {generate_prose(-n, 25)} {line} {generate_prose(n + 900, 25)}"
        for n in range(10, 210)
    ]
    texts = [*overlapping, *[duplicate] * 100, "ab" * 9_000, "é" * 700]
    random.Random(0).shuffle(texts)
    return texts


@given(st.text("ab\0é", min_size=12, max_size=200), st.integers(1, 12))
@settings(deadline=None)
def test_sort_suffixes_orders_by_window_and_groups_equal_windows(text, depth):
    data = text.encode()
    suffixes = np.arange(len(data) - depth + 1)
    sorted_suffixes, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), suffixes, suffixes == 0, depth
    )
    assert sorted_suffixes.tolist() == sorted(
        suffixes.tolist(), key=lambda start: data[start : start + depth]
    )
    windows = [data[start : start + depth] for start in sorted_suffixes]
    assert is_group_start.tolist() == [
        window != previous
        for previous, window in zip([None, *windows], windows, strict=False)
    ]


@given(st.binary(min_size=30, max_size=60), st.integers(1, 30))
@settings(deadline=None)
def test_minimizer_depends_only_on_its_window(data, anchor_bytes):
    data = np.frombuffer(data, np.uint8)
    expected = [
        compute_minimizers(data[start : start + 30], 30, anchor_bytes, 0).item()
        for start in range(len(data) - 29)
    ]
    assert compute_minimizers(data, 30, anchor_bytes, 0).tolist() == expected


def test_job_matches_reference_removal(spark, small_data):
    texts = dict(sorted(load_sample_texts(spark, small_data).items()))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(removed),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (removed, remaining) in zip(
            texts.items(), reference_removal(texts.values(), 100), strict=True
        )
    ]
    assert (
        sorted(map(tuple, repeated_passages(spark, small_data).collect())) == expected
    )
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected)


def test_match_requires_min_bytes_within_one_document(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        passage[:50],
        passage[50:],
        f"1{passage}2",
        f"3{passage[:99]}4",
        f"5{passage}6",
        passage + passage,
    ]
    assert [spans for spans, _ in run_removal(documents(spark, texts))] == [
        [],
        [],
        [],
        [],
        [(1, 101)],
        [(0, 200)],
    ]


@pytest.mark.parametrize("min_bytes", [1, 7, 100])
def test_edge_case_texts_and_column_name_collisions(spark, min_bytes):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    docs = with_clashing_columns(
        documents(spark, texts), "data", "variant", "start", "cuts", "kept"
    )
    assert run_removal(docs, min_bytes) == reference_removal(texts, min_bytes)


def test_five_megabyte_text_is_not_truncated(spark):
    half = random.Random(2).randbytes(1_250_000).hex()
    actual = run_removal(documents(spark, [f"{half}é{half}!", half[-150:]]))
    assert actual == [
        ([(2_500_002, 5_000_002)], f"{half}é!".encode()),
        ([(0, 150)], b""),
    ]


@pytest.mark.parametrize("is_foreseen", [True, False])
def test_skewed_buckets_are_split_without_missing_duplicates(
    spark, configure, monkeypatch, as_if_huge, is_foreseen
):
    configure({FAN_OUT_CONFIG_KEY: "5"})
    passes = []
    original_materialize = repeats.materialize_as_table
    monkeypatch.setattr(
        repeats,
        "materialize_as_table",
        lambda df: passes.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(
        "fluebook.llm.heavy_keys._MOST_KEYS", 1000 if is_foreseen else 0
    )
    texts = make_skewed_corpus()
    assert run_removal(documents(spark, texts), 100, 30_000) == reference_removal(
        texts, 100
    )
    assert 1 < len(passes) < 8


def test_shard_assignment_is_deterministic_on_retry_with_reordered_rows():
    all_heavy_keys = SimpleNamespace(
        value=HeavyKeys(pd.Index([], np.int64), np.array([10**9]))
    )
    dedup_pass = repeats._DedupPass(
        100, 25, 0, 30_000, n_shards=50, crowded=all_heavy_keys
    )
    texts = [*make_skewed_corpus()[:40], "ab" * 9_000, generate_prose(4, 70_000)]
    rows = [
        {"doc": n, "variant": 0, "start": 7 * n, "data": text.encode()}
        for n, text in enumerate(texts)
    ]

    def get_shard_assignments(rows):
        output_rows = [
            row
            for batch in dedup_pass.deal([pa.RecordBatch.from_pylist(rows)])
            for row in batch.to_pylist()
        ]
        return {
            (row["doc"], row["start"] + n, row["shard"])
            for row in output_rows
            for n in range(len(row["data"]) - 99)
        }

    initial = get_shard_assignments(rows)
    retried = get_shard_assignments(rows[::-1])
    assert (len(initial), len(initial ^ retried)) == (
        sum(len(row["data"]) - 99 for row in rows),
        0,
    )


def test_duplicate_rows_and_duplicate_or_null_ids(spark):
    first = generate_prose(5, 40)
    second = generate_prose(6, 40)
    texts = [first, first, first, second, second, second + "!"]
    ids = [1, 1, None, 2, 3, 3]
    rows = remove_repeated_substrings(documents(spark, texts, ids)).collect()
    actual = sorted((row.doc_id or 9, bytes(row.kept).decode()) for row in rows)
    assert actual == [(1, first), (1, first), (2, second), (3, ""), (3, "!"), (9, "")]


def test_empty_input_returns_no_rows(spark):
    assert run_removal(documents(spark, [])) == []
