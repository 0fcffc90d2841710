"""Test each pipeline stage on seeded test cases and edge-case rows. The credential used here is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from fluebook.sources.commits import published
from tests.comparing import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_prose(1000, 30)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_prose(seed, 900) for seed in range(40)]
    texts += [
        texts[3],
        f"{texts[4]} more",
        generate_prose(50, 300).replace(" ", "### "),
        "too short",
        None,
    ]
    texts += [
        f"{generate_prose(51, 300)} {BENCHMARK_ITEM}",
        f'{generate_prose(52, 900)} token = "made-up-for-the-test"',
    ]
    documents(spark, texts, sources=["big"] * 35 + ["small"] * 12).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_its_target_content(spark, corpus, tmp_path):
    mixed = collect_by_key(
        corpus_pipeline.run(spark, corpus, str(tmp_path)), "doc_id", "text", "n_chars"
    )
    output_dir = published(spark, str(tmp_path))
    outputs = {
        name: collect_by_key(
            spark.read.parquet(f"{output_dir}/{name}"), "doc_id", "text", "n_chars"
        )
        for name in STAGES
    }
    assert set(outputs["quality_rules"]) == {*range(42), 45, 46}
    assert set(outputs["near_duplicates"]) == {*range(40), 45, 46}
    assert set(outputs["decontamination"]) == {*range(40), 46}
    redacted = f'{generate_prose(52, 900)} token = "[REDACTED]"'
    assert outputs["secret_scan"] == outputs["decontamination"] | {
        46: (redacted, len(redacted))
    }
    assert mixed and mixed.items() < outputs["secret_scan"].items()


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [1, 1, 1, None]),
        ("near_duplicates", [1, 1, 1, None]),
        ("decontamination", [1, 1, 1, None]),
        ("secret_scan", [1, 1, 1, 1, None]),
    ],
)
def test_rows_with_duplicate_or_null_ids_are_filtered_by_content(
    spark, corpus, as_if_huge, name, kept_ids
):
    texts = [
        generate_prose(1, 200),
        generate_prose(1, 200),
        BENCHMARK_ITEM,
        "short",
        generate_prose(2, 200),
        *EDGE_CASE_TEXTS,
    ]
    ids = [1, 1, 1, 1, None, *range(100, 100 + len(EDGE_CASE_TEXTS))]
    docs = documents(
        spark, texts, ids, langs=[None] * len(texts), sources=[None] * len(texts)
    )
    result = STAGES[name](
        spark, with_clashing_columns(docs, "kept", "digest", "leads"), corpus
    )
    assert result.dtypes == docs.dtypes
    assert (
        sorted(
            (row.doc_id for row in result.collect() if (row.doc_id or 0) < 100),
            key=repr,
        )
        == kept_ids
    )


def test_source_mixing_handles_edge_case_rows(spark, corpus):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS * 4,
        [None, *range(43)],
        langs=[None] * 44,
        sources=[None, "a"] * 22,
    )
    mixed = STAGES["source_mixing"](
        spark, with_clashing_columns(docs, "topic", "drawn", "n_tokens"), corpus
    )
    assert mixed.columns == [*docs.columns, "n_tokens", "topic", "probability"]
    assert 0 < mixed.count() < 44


def test_source_mixing_temperature_samples_half_the_tokens_and_keeps_duplicates_together(
    spark, corpus
):
    sources = ["big"] * 2400 + ["small"] * 600
    docs = documents(spark, ["a b c"] * 3000, sources=sources)
    sampled = Counter(
        STAGES["source_mixing"](spark, docs.union(docs), corpus)
        .select("doc_id", "source")
        .collect()
    )
    expected = {
        source: 1500 * n**0.3 / (2400**0.3 + 600**0.3)
        for source, n in Counter(sources).items()
    }
    assert Counter(source for _, source in sampled) == pytest.approx(
        expected, rel=0.08
    ) and set(sampled.values()) == {2}


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, corpus, name):
    assert STAGES[name](spark, documents(spark, []), corpus).count() == 0
