"""Tests that jobs and pipeline stages do not truncate a 5 MB text whose relevant content is at the very end.

The insult and the credential used here are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from fluebook.llm import queries
from fluebook.sources.commits import published
from tests.comparing import collect_by_key
from tests.llm.samples import EDITS_SCHEMA, documents, generate_prose

N_WORDS = 900_000
BODY = generate_prose(1, N_WORDS)
ITEM = generate_prose(2, 30, "bcdfghjk")
TEXT_SUFFIX = '. You blockhead! token="made-up-for-the-test"'


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    assert len(BODY) > 5_000_000
    short_texts = [
        generate_prose(n, 100) + ". You blockhead!" * (n % 2) for n in range(10, 70)
    ]
    texts = [
        BODY + TEXT_SUFFIX,
        f"{BODY} {ITEM}",
        f"{generate_prose(3, N_WORDS, 'adeilnrt')} {ITEM}",
        *short_texts,
    ]
    tables = {
        "benchmark": ([(0, ITEM)], "item_id long, text string"),
        "labels": (
            [(n, n % 2, 1 - n % 2) for n in range(3, 63)],
            "doc_id long, quality int, toxic int",
        ),
        "pages": (
            [(0, None, f"<nav>Home</nav><p>{BODY}<p>The end")],
            "page_id long, url string, html string",
        ),
        "document_edits": ([(0, 1, 10**9, 0, " one")], EDITS_SCHEMA),
    }
    data_dir = tmp_path_factory.mktemp("long")
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    for name, table in tables.items():
        spark.createDataFrame(*table).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_jobs_do_not_truncate_long_texts(spark, corpus):
    predicates = {
        queries.quality_verdicts: f"doc_id = 0 AND n_words = {N_WORDS + 3} AND kept",
        queries.near_duplicates: "doc_id = 1 AND component_id = 0",
        queries.language_model_scores: f"doc_id = 0 AND n_tokens = {N_WORDS + 4} AND score BETWEEN -1e7 AND -1e5",
        queries.page_texts: f"n_chars = {len(' '.join(BODY.split())) + 9} AND endswith(text, 'The end')",
        queries.benchmark_contamination: f"doc_id = 1 AND n_words = {N_WORDS + 30} AND n_hit = 30",
        queries.toxicity_scores: f"doc_id = 0 AND endswith(offending, '{len(BODY) + 2}:{len(BODY) + 15}')",
        queries.source_mixture: f"doc_id = 1 AND n_tokens = {N_WORDS + 30} AND probability > 0",
        queries.secret_findings: f"doc_id = 0 AND spans = 'assign:{len(BODY) + 17}:{len(BODY) + 44}'",
        queries.edited_token_counts: "n_tokens_after = n_tokens_before + 1 AND n_tokens_before > 1e6",
        queries.quality_scores: "doc_id = 0 AND score BETWEEN 0 AND 1",
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = pool.map(
            lambda job: (
                job.__name__,
                job(spark, corpus).filter(predicates[job]).count(),
            ),
            predicates,
        )
        assert dict(counts) == {job.__name__: 1 for job in predicates}


def test_pipeline_stages_do_not_truncate_long_texts(spark, corpus, tmp_path):
    mixture_texts = collect_by_key(
        corpus_pipeline.run(spark, corpus, str(tmp_path)), "doc_id", "text"
    )
    output_dir = published(spark, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    texts_per_stage = [
        collect_by_key(stage_df.filter("doc_id < 3"), "doc_id", "text")
        for stage_df in stage_dfs
    ]
    assert list(map(set, texts_per_stage)) == [{0, 1, 2}, {0, 2}, {0}, {0}]
    redacted_text = BODY + TEXT_SUFFIX.replace("made-up-for-the-test", "[REDACTED]")
    assert (
        texts_per_stage[-1][0] == mixture_texts.get(0, redacted_text) == redacted_text
    )
