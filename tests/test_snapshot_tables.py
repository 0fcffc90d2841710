"""Tests that bucketed snapshot tables serve reports without the source data or a shuffle."""

import pytest

from fluebook.errors import InputError
from fluebook.operators.lineage import materialize
from fluebook.plans.publication import snapshot_tables
from fluebook.plans.publication.snapshot_tables import (
    build_snapshot_tables,
    open_snapshot,
)
from fluebook.plans.publication.summary import write_summary
from tests.building import installation, report, write_inputs
from tests.comparing import assert_same_table, get_physical_plan
from tests.odd_tables import make_edge_case_tables
from tests.statements import compute_expected_result


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("in"), **make_edge_case_tables())
    out_dir = tmp_path_factory.mktemp("out")
    build_snapshot_tables(spark, data_dir, f"{out_dir}/it's here", n_buckets=4)
    return data_dir, f"{out_dir}/it's here"


def test_profiles_and_sql_joins_on_snapshot_tables_avoid_shuffle(
    spark, stored, as_if_huge
):
    snapshot = open_snapshot(spark, stored[1], "kept")
    join_query = """SELECT installation_id, period_year FROM kept_sites AS s JOIN kept_yearly AS y
        ON s.country = y.registry_code AND s.installation_identifier = y.installation_identifier"""
    for df in (
        snapshot.profiles(),
        snapshot.profiles([2025]),
        snapshot.contents(),
        spark.sql(join_query),
    ):
        assert "Exchange" not in get_physical_plan(df)


def test_new_session_builds_extract_and_summary_from_snapshot_tables_only(
    spark, stored, tmp_path
):
    new_session = spark.newSession()
    profiles = open_snapshot(new_session, stored[1]).profiles()
    assert not any(stored[0] in path for path in profiles.inputFiles())
    expected_extract = compute_expected_result("build_extract", stored[0])
    assert_same_table(
        new_session.table("snapshot_sites").select(expected_extract.column_names),
        expected_extract,
    )
    summary = write_summary(materialize(profiles), str(tmp_path / "summary"))
    assert_same_table(
        summary, compute_expected_result("build_summary_document", stored[0])
    )


def test_rerun_overwrites_both_tables_and_splits_skewed_bucket_across_tasks(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshot_tables, "_CROWDED_ROWS", 100)
    yearly = [report("AA_1", 2025, 7)] * 300 + [report("AA_2", 2025, -1, allocation=-1)]
    data_dir = write_inputs(
        tmp_path, installations=[installation("AA_1")], installation_years=yearly
    )
    contents = build_snapshot_tables(spark, data_dir)
    assert [
        spark.table(f"snapshot_{suffix}").count() for suffix in ("sites", "yearly")
    ] == [1, 301]
    assert "Bucketed: true" not in get_physical_plan(contents)
    assert_same_table(
        contents, compute_expected_result("build_snapshot_tables", data_dir)
    )


def test_rejects_table_name_conflict_and_missing_inputs(spark, stored, tmp_path):
    spark.range(1).createTempView("taken_yearly")
    with pytest.raises(InputError, match="taken_yearly is taken"):
        build_snapshot_tables(spark, stored[0], name="taken")
    with pytest.raises(InputError, match="installations, installation_years"):
        build_snapshot_tables(spark, str(tmp_path))
