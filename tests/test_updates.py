"""Tests for incremental table updates with late, duplicate and invalid input batches."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from fluebook.cli import discover_jobs
from fluebook.errors import InputError
from fluebook.plans.updates.feeds import split_into_batches
from fluebook.plans.updates.merges import StoredRegister, StoredReports
from fluebook.plans.updates.provisional import build_provisional_year
from fluebook.plans.updates.refresh import refresh_extract
from fluebook.plans.updates.report_files import (
    REQUIRED_HEADERS,
    ReportStore,
    ingest_report_files,
)
from fluebook.plans.updates.versions import StoredHistory
from fluebook.sources.commits import CommitFolder, published
from fluebook.sources.inputs import read_input
from tests.building import (
    FEED_START,
    filing,
    installation,
    report,
    report_file,
    table,
    update,
    write_inputs,
)
from tests.comparing import assert_same_table, collect_by_key, recorded_plans
from tests.odd_tables import make_edge_case_tables
from tests.statements import compute_expected_result

TABLES = make_edge_case_tables(seed=2)

SNAPSHOT = {
    "installations": [installation(f"AA_{i}") for i in range(4)]
    + [installation("AA_4", lat=None)],
    "installation_years": [report(f"AA_{i}", 2025, 10) for i in range(5)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("in"), **TABLES)


def apply_out_of_order(spark, store, feed):
    """Apply the shuffled feed in three batches, replaying the first under both its original name and a new one."""
    for offset, batch_name in ((0, "a"), (1, "b"), (0, "a"), (2, "c"), (0, "resent")):
        store.apply(table(spark, feed, TABLES[feed][offset::3]), batch_name)


def test_split_into_batches_preserves_row_count(spark, data_dir):
    filings_df = read_input(spark, data_dir, "report_filings")
    batch_sizes = [
        batch_df.count()
        for batch_df in split_into_batches(filings_df, "received_at", 3)
    ]
    assert all(batch_sizes) and sum(batch_sizes) == len(TABLES["report_filings"])


def test_register_merge_is_independent_of_arrival_order(spark, data_dir, tmp_path):
    store = StoredRegister(spark, str(tmp_path))
    store.table.start_from(read_input(spark, data_dir, "installations"))
    apply_out_of_order(spark, store, "register_updates")
    assert_same_table(
        store.read(), compute_expected_result("merge_register_updates", data_dir)
    )


def test_report_merge_is_independent_of_arrival_order(spark, data_dir, tmp_path):
    store = StoredReports(spark, str(tmp_path))
    store.table.start_from(read_input(spark, data_dir, "installation_years"))
    apply_out_of_order(spark, store, "report_filings")
    assert_same_table(
        store.read(), compute_expected_result("merge_report_filings", data_dir)
    )

    validation_results = compute_expected_result(
        "stream_screen_filings", data_dir
    ).to_pylist()
    quarantined = collect_by_key(store.quarantine.read(), "filing_id", "verdict")
    assert quarantined == {
        row["filing_id"]: row["verdict"]
        for row in validation_results
        if row["verdict"] != "accepted"
    }
    assert all(
        part_file.parent.name.startswith("period_year=")
        for part_file in (tmp_path / "reports").rglob("*.parquet")
    )


def test_history_merges_late_arriving_updates(spark, data_dir, tmp_path):
    history = StoredHistory(spark, str(tmp_path))
    history.start_from(read_input(spark, data_dir, "installations"))
    apply_out_of_order(spark, history, "register_updates")
    assert_same_table(
        history.read(), compute_expected_result("register_history", data_dir)
    )


def test_refresh_is_idempotent_and_writes_only_affected_sites(spark, tmp_path):
    updates = [
        update(1, installation("AA_1"), 0, removed=True),
        update(2, installation("AA_4"), 0),
    ]
    filings = [filing(1, "AA_2", 2025, 99, 0), filing(2, "AA_3", 2025, -7, 0)]
    data_dir = write_inputs(
        tmp_path / "in", **SNAPSHOT, register_updates=updates, report_filings=filings
    )
    for _ in range(2):
        refreshed_df = refresh_extract(spark, data_dir, str(tmp_path))
        assert collect_by_key(refreshed_df, "installation_id", "em_2025_t") == {
            "AA_0": 10,
            "AA_2": 99,
            "AA_3": 10,
            "AA_4": 10,
        }
    _, incremental_commit = CommitFolder(spark, str(tmp_path / "extract")).commits()
    is_deleted_by_id = collect_by_key(
        spark.read.parquet(incremental_commit.path), "installation_id", "is_deleted"
    )
    assert is_deleted_by_id == {"AA_1": True, "AA_2": False, "AA_4": False}


def test_refresh_failing_quality_checks_leaves_stored_extract_unchanged(
    spark, tmp_path, caplog
):
    tables = {**SNAPSHOT, "installation_years": [report("AA_4", 2025, -9)]}
    data_dir = write_inputs(
        tmp_path / "in", **tables, register_updates=[update(1, installation("AA_4"), 0)]
    )
    assert (
        collect_by_key(
            refresh_extract(spark, data_dir, str(tmp_path)),
            "installation_id",
            "em_2025_t",
        )["AA_4"]
        == -9
    )
    assert "non_negative" in caplog.text
    assert len(CommitFolder(spark, str(tmp_path / "extract")).commits()) == 1


def test_refresh_scans_feeds_only_during_ingestion(
    spark, data_dir, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    with recorded_plans(spark) as plans:
        refresh_extract(spark, data_dir, str(tmp_path))
    plan_text = "".join(plans[None])
    assert (
        plan_text.count("register_updates.parquet"),
        plan_text.count("report_filings.parquet"),
    ) == (2, 3)


def test_refresh_preserves_duplicate_ids_and_null_keys(spark, tmp_path):
    register = [
        installation("AA_1"),
        installation("AA_1", installation_identifier=2),
        installation("AA_3", registry_code=None),
        {**installation("AA_4"), "installation_id": None},
    ]
    feeds = {
        "register_updates": [
            update(1, installation("AA_3", registry_code=None, city="New"), 0)
        ],
        "report_filings": [
            filing(1, "AA_2", 2025, 99, 0),
            filing(2, "AA_4", 2025, 99, 0),
        ],
    }
    data_dir = write_inputs(
        tmp_path / "in", **{**SNAPSHOT, "installations": register}, **feeds
    )
    rows = (
        refresh_extract(spark, data_dir, str(tmp_path))
        .select("installation_id", "city", "em_2025_t")
        .collect()
    )
    expected = [
        ("AA_1", None, 10),
        ("AA_1", None, 99),
        ("AA_3", "New", None),
        (None, None, 10),
    ]
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_loading_report_files_is_idempotent(spark, tmp_path):
    # The malformed line and the invalid file are synthetic test data.
    header = ",".join(REQUIRED_HEADERS)
    initial_files = [
        report_file("a.csv", f"{header}\nAA,1,2026,5,,\nAA,2,2026,five,,"),
        report_file("b.csv", "NOTE\nnothing"),
    ]
    new_files = [report_file("c.csv", f"{header}\nAA,3,2025,7,,")]
    store = ReportStore(spark, str(tmp_path))
    for batch in (initial_files, initial_files, initial_files + new_files):
        store.load(table(spark, "report_files", batch))
    assert collect_by_key(store.reports(), "period_year", "verified_emissions") == {
        2026: 5,
        2025: 7,
    }
    assert [tuple(row) for row in store.quarantine().collect()] == [
        ("a.csv", 3, "AA,2,2026,five,,", "bad_value")
    ]
    assert collect_by_key(store.files(), "file_name", "accepted") == {
        "a.csv": True,
        "b.csv": False,
        "c.csv": True,
    }
    assert len(list(Path(tmp_path).glob("*/table=reports/period_year=*"))) == 2


def test_corrected_file_supersedes_earlier_versions_and_stale_file_does_not(
    spark, tmp_path
):
    def ingest(dir_name, csv_text, day):
        file_record = {
            **report_file("a.csv", csv_text),
            "received_at": FEED_START + timedelta(days=day),
        }
        reports_df = ingest_report_files(
            spark,
            write_inputs(tmp_path / dir_name, report_files=[file_record]),
            str(tmp_path / "out"),
        )
        return collect_by_key(reports_df, "line_no", "verified_emissions")

    header = ",".join(REQUIRED_HEADERS)
    assert ingest("rejected", f"{header.lower()}\nAA,1,2026,5,,", 1) == {}
    assert ingest("mended", f"{header}\nAA,1,2026,5,,\nAA,2,2026,6,,", 1) == {
        2: 5,
        3: 6,
    }
    assert ingest("corrected", f"{header}\nAA,1,2026,7,,", 2) == {2: 7}
    assert ingest("stale", f"{header}\nAA,1,2026,5,,", 1) == {2: 7}


def test_incremental_refreshes_match_single_combined_refresh(spark, tmp_path):
    batches = [
        (
            [update(2, installation("AA_1", city="New"), 5)],
            [filing(1, "AA_2", 2025, 99, 0)],
        ),
        (
            [update(1, installation("AA_1"), 4)],
            [filing(2, "AA_2", 2024, 7, 1), filing(3, "AA_1", 2025, 1, 1)],
        ),
    ]
    for batch_id, (updates, filings) in enumerate(batches):
        data_dir = write_inputs(
            tmp_path / str(batch_id),
            **SNAPSHOT,
            register_updates=updates,
            report_filings=filings,
        )
        refreshed_df = refresh_extract(spark, data_dir, str(tmp_path))
    updates, filings = (first + second for first, second in zip(*batches, strict=True))
    combined_dir = write_inputs(
        tmp_path / "all", **SNAPSHOT, register_updates=updates, report_filings=filings
    )
    assert_same_table(
        refreshed_df, compute_expected_result("refresh_extract", combined_dir)
    )
    assert collect_by_key(refreshed_df, "installation_id", "em_2024_t", "em_2025_t")[
        "AA_2"
    ] == (7, 99)


def test_batch_blocked_by_quality_check_is_applied_with_corrective_batch(
    spark, tmp_path
):
    snapshot = {**SNAPSHOT, "installation_years": [report("AA_4", 2025, -9)]}
    failing_feeds = {
        "register_updates": [update(1, installation("AA_4"), 0)],
        "report_filings": [filing(1, "AA_0", 2025, 3, 0)],
    }
    for dir_name, feeds in (
        ("faulty", failing_feeds),
        ("mending", {"report_filings": [filing(2, "AA_4", 2025, 9, 1)]}),
    ):
        refreshed_df = refresh_extract(
            spark, write_inputs(tmp_path / dir_name, **snapshot, **feeds), str(tmp_path)
        )
    assert collect_by_key(
        refreshed_df.filter("em_2025_t > 0"), "installation_id", "em_2025_t"
    ) == {"AA_0": 3, "AA_4": 9}


@pytest.mark.parametrize(
    "name",
    [
        "merge_register_updates",
        "merge_report_filings",
        "refresh_extract",
        "register_history",
        "stream_region_assignment",
        "stream_sector_totals",
    ],
)
def test_rejects_changed_snapshot(spark, tmp_path, name):
    job = discover_jobs()[name]
    job(spark, write_inputs(tmp_path / "old", **SNAPSHOT), str(tmp_path))
    changed_snapshot = {
        "installations": SNAPSHOT["installations"][1:],
        "installation_years": [report("AA_1", 2025, 777)],
    }
    with pytest.raises(InputError, match="another snapshot"):
        job(spark, write_inputs(tmp_path / "new", **changed_snapshot), str(tmp_path))


def test_provisional_year_updates_incrementally_and_lists_unmatched_reports_and_missing_sites(
    spark, tmp_path
):
    def build_totals(name, lines):
        file_record = report_file(
            f"{name}.csv", "\n".join([",".join(REQUIRED_HEADERS), *lines])
        )
        data_dir = write_inputs(tmp_path / name, **SNAPSHOT, report_files=[file_record])
        totals_df = build_provisional_year(spark, data_dir, str(tmp_path))
        return tuple(totals_df.select("n_reported", "tonnes_2026", "n_missing").first())

    assert build_totals("b", ["AA,0,2026,8,,", "AA,4,2026,8,,"]) == (1, 8, 3)
    for _ in range(2):
        assert build_totals("a", ["AA,0,2026,1,,", "AA,1,2026,20,,"]) == (2, 28, 2)
    published_dir = published(spark, str(tmp_path))
    assert collect_by_key(
        spark.read.parquet(f"{published_dir}/unmatched_reports"), "file_name", "line_no"
    ) == {"b.csv": 3}
    assert set(
        collect_by_key(
            spark.read.parquet(f"{published_dir}/missing_sites"),
            "installation_id",
            "sector",
        )
    ) == {"AA_2", "AA_3"}
