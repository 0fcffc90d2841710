"""Test every job on tables where all non-ID columns are null, and the errors raised for missing inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fluebook.errors import InputError
from fluebook.llm import queries
from tests.llm.samples import DOCUMENTS_SCHEMA, EDITS_SCHEMA

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "document_edits": EDITS_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>",
}

EXPECTED = {
    queries.quality_verdicts: {"n_words": 0, "n_dup_lines": 0, "kept": False},
    queries.near_duplicates: {"fingerprint": "0" * 16, "component_id": 1},
    queries.language_model_scores: {"n_tokens": 1, "n_known": 1, "train_tokens": 1},
    queries.page_texts: {"text": "", "n_chars": 0},
    queries.benchmark_contamination: {"n_words": 0, "contaminated": False},
    queries.toxicity_scores: {"score": 0.0, "offending": ""},
    queries.source_mixture: {"n_tokens": 0, "drawn": False},
    queries.secret_findings: {"n_hex": 0, "spans": ""},
    queries.quality_scores: {"score": 0.5, "predicted": 0},
    queries.edited_token_counts: {"n_tokens_after": 0, "n_edits": 1},
    queries.repeated_passages: {"n_bytes": 0, "n_removed": 0, "n_spans": 0},
    queries.top_collocations: {},
    queries.embedding_clusters: {},
}


def test_every_job_handles_null_values(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        row = (1, *[None] * schema.count(","))
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def run_job(job):
        return [
            row.asDict()
            for row in job(spark, str(tmp_path)).select(*EXPECTED[job]).collect()
        ]

    with ThreadPoolExecutor(max_workers=3) as pool:
        assert list(pool.map(run_job, EXPECTED)) == [
            [row] if row else [] for row in EXPECTED.values()
        ]


def test_input_error_names_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(InputError, match="Missing input .*: pages"):
        queries.page_texts(spark, str(tmp_path))
    spark.range(1).toDF("page_id").write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(InputError, match="pages lacks the columns url, html"):
        queries.page_texts(spark, str(tmp_path))
