"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from fluebook.errors import InputError
from fluebook.sources.commits import CommitFolder
from fluebook.streaming.alerts import FilingsAfterRevocation, RevisionAlerts
from fluebook.streaming.filings import CurrentReports, DailyFilings, FilingValidator
from fluebook.streaming.jobs import FILINGS, UPDATES
from fluebook.streaming.lookups import StateLookup
from fluebook.streaming.snapshot import LiveRegionAssignment, SectorTotals
from tests.building import (
    filing,
    installation,
    region,
    report,
    square,
    update,
    write_inputs,
    write_rows,
)
from tests.comparing import assert_same_table, collect_by_key
from tests.odd_tables import make_edge_case_tables
from tests.statements import compute_expected_result

TABLES = make_edge_case_tables(seed=3)

JOBS = {
    "stream_screen_filings": FilingValidator,
    "stream_current_reports": CurrentReports,
    "stream_daily_filings": DailyFilings,
    "stream_sector_totals": SectorTotals,
    "stream_revision_alerts": RevisionAlerts,
    "stream_region_assignment": LiveRegionAssignment,
    "stream_filings_after_revocation": FilingsAfterRevocation,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("in"), **TABLES)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows as a new Parquet file in a feed's source directory under `tmp_path`."""

    def write_feed_file(feed, rows):
        source_dir = tmp_path / "inbox" / feed
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", feed, rows
        )

    return write_feed_file


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_feed_and_crash(
    spark, data_dir, tmp_path, deliver, monkeypatch, name
):
    def create_job():
        return JOBS[name](spark, data_dir, str(tmp_path), files_per_batch=1)

    def deliver_slice(offset):
        for feed in JOBS[name].feeds:
            deliver(feed, TABLES[feed][offset::3])

    deliver_slice(0)
    create_job().catch_up()

    deliver_slice(1)
    if JOBS[name] is not FilingsAfterRevocation:
        original_finish = CommitFolder.finish

        def crash_after_first_commit(commit_folder, commit):
            original_finish(commit_folder, commit)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(CommitFolder, "finish", crash_after_first_commit)
            create_job().catch_up()

    deliver_slice(2)
    create_job().catch_up()
    assert_same_table(create_job().result(), compute_expected_result(name, data_dir))


def test_late_filing_between_two_filings_retracts_their_alert(
    spark, data_dir, tmp_path, deliver
):
    job = RevisionAlerts(spark, data_dir, str(tmp_path))
    deliver(
        FILINGS,
        [filing(1, "AA_1", 2025, 100, day=1), filing(3, "AA_1", 2025, 110, day=3)],
    )
    job.catch_up()
    assert collect_by_key(
        job.result(), "filing_id", "previous_filing_id", "change_pct"
    ) == {3: (1, 10.0)}
    deliver(FILINGS, [filing(2, "AA_1", 2025, 105, day=2)])
    job.catch_up()
    assert job.result().isEmpty()


def test_filings_older_than_retained_state_fall_back_to_log(
    spark, data_dir, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr("fluebook.streaming.alerts._RECENT_FILINGS", 2)
    for offset in range(3):
        deliver(FILINGS, TABLES[FILINGS][offset::3])
    job = RevisionAlerts(spark, data_dir, str(tmp_path), files_per_batch=1)
    job.catch_up()
    assert_same_table(
        job.result(), compute_expected_result("stream_revision_alerts", data_dir)
    )


def test_state_lookup_reads_only_batch_keys_from_large_table(spark, tmp_path):
    lookup = StateLookup(spark, f"{tmp_path}/table", "id bigint, twice bigint", ["id"])
    batch_results = []
    lookup.table.append(
        spark.range(1_000_000).selectExpr("id", "2 * id AS twice"), "history"
    )

    def record_batch(batch_df, entries_df, batch_name):
        batch_results.append(
            (entries_df.groupBy().sum("twice").first()[0], entries_df.inputFiles())
        )

    for step in (1_000_000, 20):
        spark.range(1, 1_000_000, step).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        keys_df = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/inbox")
        writer = lookup.each_batch(keys_df, keys_df, record_batch).option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    assert batch_results == [(2, []), (2 * sum(range(1, 1_000_000, 20)), [])]
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (
        50_001,
        1_000_001,
    )
    assert state_metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert [
        source.numInputRows
        for source in query.lastProgress.sources
        if "/table" in source.description
    ] == [0]


def test_totals_are_initialized_from_snapshot_and_published_after_each_batch(
    spark, tmp_path, deliver
):
    snapshot = {
        "installations": [installation("AA_1")],
        "installation_years": [report("AA_1", 2025, 100)],
    }
    job = SectorTotals(spark, write_inputs(tmp_path / "in", **snapshot), str(tmp_path))
    steps = [
        ([], (100, 1, 0)),
        (
            [filing(2, "AA_1", 2025, 70, day=2), filing(9, "ZZ_1", 2025, 5, day=2)],
            (70, 1, 1),
        ),
        ([filing(1, "AA_1", 2025, 999, day=1)], (70, 1, 1)),
        ([filing(3, "AA_1", 2025, 70, day=3, withdrawn=True)], (0, 0, 1)),
    ]
    for filings, expected in steps:
        deliver(FILINGS, filings)
        job.catch_up()
        assert (
            collect_by_key(job.result(), "year", "tonnes", "n_emitting", "n_refiled")[
                2025
            ]
            == expected
        )


def test_restarted_validator_uses_updated_register(spark, tmp_path, deliver):
    for version, installation_id in enumerate(["AA_1", "AA_2"]):
        data_dir = write_inputs(
            tmp_path / f"in-{version}",
            installations=[installation(installation_id)] * 2,
        )
        job = FilingValidator(spark, data_dir, str(tmp_path))
        deliver(
            FILINGS,
            [filing(10 * version + i, f"AA_{i}", 2025, 1, day=0) for i in (1, 2)],
        )
        job.catch_up()
    rows = sorted(job.result().select("filing_id", "known").collect())
    assert rows == [(1, True), (2, False), (11, False), (12, True)]


def test_region_assignment_applies_inserts_updates_and_deletes(
    spark, tmp_path, deliver
):
    shapes = [
        region("AA11", [square(0, 0, 4, 4)]),
        region("AA12", [square(4, 0, 8, 4)]),
    ]
    register = [installation(f"AA_{i}") for i in (1, 2, 3)]
    data_dir = write_inputs(
        tmp_path / "in", installations=register, region_shapes=shapes
    )
    job = LiveRegionAssignment(spark, data_dir, str(tmp_path))
    moved_site = installation("AA_1", lon=5)
    new_site = installation("AA_4", lon=50)
    deliver(
        UPDATES,
        [
            update(1, moved_site, day=0),
            update(2, register[1], day=0, removed=True),
            update(3, new_site, day=0),
        ],
    )
    job.catch_up()
    assert collect_by_key(job.assignment.read(), "installation_id", "nuts2") == {
        "AA_1": "AA12",
        "AA_3": "AA11",
        "AA_4": None,
    }


def test_small_backfill_uses_session_shuffle_partitions_and_persists_lane_count(
    spark, data_dir, tmp_path
):
    result_df = FilingsAfterRevocation(spark, data_dir, str(tmp_path), lanes=5).replay(
        1
    )
    assert_same_table(
        result_df, compute_expected_result("stream_filings_after_revocation", data_dir)
    )
    assert (
        '"spark.sql.shuffle.partitions":"3"'
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert FilingsAfterRevocation(spark, data_dir, str(tmp_path)).lanes() == 5
    with pytest.raises(InputError, match="started with 5 lanes"):
        FilingsAfterRevocation(spark, data_dir, str(tmp_path), lanes=6).catch_up()


def test_daily_filings_distributes_hot_key_across_all_partitions(
    spark, data_dir, tmp_path, deliver
):
    job = DailyFilings(spark, data_dir, str(tmp_path))
    deliver(FILINGS, [filing(i, "AA_1", 2025, 1, day=0) for i in range(300)])
    job.catch_up()
    assert collect_by_key(job.result(), "n_filings", "n_installations") == {300: 1}
    first_operator_state_df = (
        spark.read.format("statestore")
        .option("operatorId", 2)
        .load(str(tmp_path / "checkpoint"))
    )
    assert (
        first_operator_state_df.filter("NOT key.is_filing")
        .select("partition_id")
        .distinct()
        .count()
        == 3
    )
