"""Tests that compare corpus jobs with their equivalent SQL queries, run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from fluebook.llm import queries
from fluebook.sql import load_sql
from tests.comparing import assert_same_table

JOB_INPUTS = {
    "repeated_passages": "documents",
    "top_collocations": "documents",
    "embedding_clusters": "embeddings",
}


@pytest.mark.parametrize("job", JOB_INPUTS)
def test_job_matches_reference_sql(spark, medium_data, job):
    path = Path(medium_data, f"{JOB_INPUTS[job]}.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(JOB_INPUTS[job])
        expected = connection.sql(load_sql(job)).to_arrow_table()
    assert len(expected) > 20
    assert_same_table(getattr(queries, job)(spark, medium_data), expected)
