"""Tests for the phrase graph and collocation mining against brute-force phrase counts."""

import random
import re
from collections import Counter

import pytest

from fluebook.llm import collocations
from fluebook.llm.collocations import mine_collocations
from fluebook.llm.de_bruijn import PhraseGraph, build_graph
from fluebook.llm.exchange import FAN_OUT_CONFIG_KEY
from fluebook.llm.queries import top_collocations
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_prose,
    with_clashing_columns,
)


def reference_counts(texts, langs, max_words, min_count):
    """Return the count of each frequent ``(lang, words)``; ``(lang, ())`` holds the language's total word count."""
    counts = Counter()
    for text, lang in zip(texts, langs, strict=True):
        for segment in re.split("[.,;:!?\x0a-\x0d]", lower_ascii(text)):
            words = tuple(re.findall("[^ \t]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:end]) for end in ends
                )
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_collocations(texts, langs, max_words=5, min_count=100, percent=100):
    counts = reference_counts(texts, langs, max_words, min_count)
    subsumed = set()
    scored = []
    for (lang, words), count in counts.items():
        subphrases = {
            (lang, words[a:b]) for b in range(len(words) + 1) for a in range(b)
        } - {(lang, words)}
        subsumed |= {
            subphrase
            for subphrase in subphrases
            if 100 * count >= percent * counts[subphrase]
        }
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            total = counts[lang, ()]
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            scores = [
                1000 * count * total // (left * right) for left, right in split_counts
            ]
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    *split_counts[scores.index(min(scores))],
                    total,
                    min(scores),
                )
            )
    scored.sort(key=lambda row: (row[0], -row[-1], -row[2], row[1].encode()))
    first_index_by_lang = {
        row[0]: index for index, row in reversed(list(enumerate(scored)))
    }
    return [
        (lang, index - first_index_by_lang[lang] + 1, *rest)
        for index, (lang, *rest) in enumerate(scored)
    ]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def make_skewed_corpus():
    """Return texts and their languages, where a third of the texts are duplicates and the rest share a hot bigram."""
    texts = [generate_prose(n, 60).replace(". ", " of The ") for n in range(120)] + [
        generate_prose(999, 50)
    ] * 60
    return texts, random.Random(0).choices(
        ["en", "de", None, "und", "", "e n"], [9, 2, 1, 1, 1, 1], k=len(texts)
    )


def test_job_matches_brute_force_counts(spark, medium_data):
    texts, langs = zip(
        *spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("text", "lang")
        .collect()
    )
    expected = reference_collocations(texts, langs)
    assert (
        collect_sorted_rows(top_collocations(spark, medium_data, 20))
        == [row for row in expected if row[1] <= 20]
        != expected
    )


@pytest.mark.parametrize(
    ("max_words", "min_count", "percent"), [(5, 3, 100), (3, 1, 60), (2, 2, 100)]
)
def test_handles_edge_case_texts_languages_and_column_name_collisions(
    spark, max_words, min_count, percent
):
    texts, langs = make_skewed_corpus()
    texts = [*texts, *EDGE_CASE_TEXTS * 3, "a  b\tc,a b c"]
    langs = [*langs, *["en"] * (3 * len(EDGE_CASE_TEXTS) + 1)]
    docs = with_clashing_columns(
        documents(spark, texts, [None] * len(texts), langs), "words", "phrase", "weight"
    )
    settings = max_words, min_count, percent
    assert collect_sorted_rows(
        mine_collocations(docs, *settings)
    ) == reference_collocations(texts, langs, *settings)


@pytest.mark.parametrize("is_foreseen", [True, False])
def test_skew_handling_preserves_counts_of_frequent_phrases(
    spark, configure, monkeypatch, as_if_huge, is_foreseen
):
    configure({FAN_OUT_CONFIG_KEY: "6"})
    monkeypatch.setattr(
        "fluebook.llm.heavy_keys._MOST_KEYS", 1000 if is_foreseen else 0
    )
    texts, langs = make_skewed_corpus()
    counts = (
        build_graph(documents(spark, texts, langs=langs), 5, 4, shard_bytes=16_000)
        .counts()
        .collect()
    )
    assert {
        (lang, tuple(words)): count for lang, words, count in counts
    } == reference_counts(texts, langs, 5, 4)


def test_path_extends_while_all_its_occurrences_continue(spark):
    texts = (
        ["a b c d e f g h"] * 2
        + ["e f g h i j"] * 3
        + ["x y x y x y x y", "once and never again"]
    )
    paths = build_graph(documents(spark, texts), 3, 2).paths.collect()
    actual = {" ".join(path.words): path.weight for path in paths}
    assert actual == {"a b c d e f": 2, "e f g h": 5, "g h i j": 3, "x y x y": 3}


def test_counts_five_megabyte_segment_without_truncation(spark):
    text = " ".join(f"w{n} née here" for n in range(300_000))
    assert len(text.encode()) > 5_000_000
    actual = collect_sorted_rows(mine_collocations(documents(spark, [text])))
    assert actual == [("en", 1, "née here", 300_000, 300_000, 300_000, 900_000, 3000)]


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    pair_count = 10**13 + 1
    left_count = 3 * 10**13 + 3
    right_count = 10**14
    total = 3 * 10**15 - 1
    schema = "lang string, words array<string>, weight long"
    corrections = [
        ("en", ["a"], left_count - pair_count),
        ("en", ["b"], right_count),
        ("en", [], total - left_count - right_count),
    ]
    dfs = [
        spark.createDataFrame(rows, schema)
        for rows in ([("en", ["a", "b"], pair_count)], corrections)
    ]
    monkeypatch.setattr(
        collocations, "build_graph", lambda *args: PhraseGraph(*dfs, 2, 1)
    )
    assert collect_sorted_rows(mine_collocations(documents(spark, []))) == [
        ("en", 1, "a b", pair_count, left_count, right_count, total, 9999)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(mine_collocations(documents(spark, []))) == []
