"""Tests for the query plan properties that determine how jobs scale."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from fluebook.cli import discover_jobs
from fluebook.operators.lineage import measure
from fluebook.plans.publication.summary import build_summary_document
from fluebook.plans.regions.assignment import region_assignment
from fluebook.plans.reports.allocation import allocation_summary
from fluebook.plans.reports.concentration import top_emitters
from fluebook.plans.reports.totals import top_countries
from fluebook.plans.selections import members
from fluebook.plans.selections.answers import selection_largest_sites
from fluebook.plans.selections.search import (
    find_candidate_matches,
    search,
    search_catalog,
)
from fluebook.plans.sites.profile import (
    get_geocoded_sites,
    load_sites,
    build_site_profiles,
)
from fluebook.plans.updates.merges import merge_report_filings
from fluebook.sources.inputs import read_inputs
from fluebook.sources.tables import SortedLog, write_parquet
from tests.building import (
    filing,
    frame,
    installation,
    report,
    table,
    write_inputs,
    write_rows,
)
from tests.comparing import (
    assert_same_table,
    collect_by_key,
    get_physical_plan,
    recorded_plans,
)
from tests.odd_tables import make_edge_case_tables
from tests.statements import compute_expected_result


@pytest.fixture(autouse=True)
def full_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_single_year_reports_push_down_year_filter_and_prune_columns(spark, small_data):
    assert "EqualTo(period_year,2025)" in get_physical_plan(
        allocation_summary(spark, small_data)
    )
    columns = " ".join(
        re.findall(
            "ReadSchema: (.*)", get_physical_plan(top_countries(spark, small_data))
        )
    )
    assert "verified_emissions" in columns
    assert not re.search(
        "allocation|excluded|installation_name|activity_type_code", columns
    )


def test_profile_pre_aggregates_reports_before_shuffle_and_avoids_sort_aggregate(
    spark, small_data, as_if_huge
):
    plan = get_physical_plan(load_sites(spark, small_data))
    assert plan.count("Exchange") == 3
    assert len(re.findall(r"Exchange.*\n.*HashAggregate", plan)) == 2
    assert "SortAggregate" not in plan


def test_skewed_join_key_is_split_across_tasks(spark, as_if_huge, configure):
    limits = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            **{f"spark.sql.adaptive.{limit}": "2k" for limit in limits},
        }
    )
    installations = [
        installation(f"AA_{n}", installation_identifier=n if n % 3 else 0)
        for n in range(30_000)
    ]
    tables = table(spark, "installations", installations), table(
        spark, "installation_years", [report("AA_0", 2025, 7)]
    )
    sites = build_site_profiles(*tables, [2025]).select(
        "installation_id", "tonnes_2025"
    )
    assert sum(row.tonnes_2025 == 7 for row in sites.collect()) == 10_000
    assert "skew=true" in get_physical_plan(sites)


def test_summary_scans_yearly_reports_once(spark, small_data):
    with recorded_plans(spark) as plans:
        summary = build_summary_document(spark, small_data)
    assert (
        "".join([*plans[None], get_physical_plan(summary)]).count(
            "installation_years.parquet"
        )
        == 1
    )


@pytest.mark.parametrize("max_scanned", [0, 100])
def test_long_label_yields_one_candidate_per_term_and_matches_suffix(
    spark, monkeypatch, max_scanned
):
    monkeypatch.setattr(
        "fluebook.plans.selections.search._MAX_SCANNED_TERMS", max_scanned
    )
    label = "ab" * 60_000 + "🙂c"
    terms = frame(
        spark,
        enumerate(["abab🙂c", "abax", "🙂", "x"]),
        "search_id long, typed_text string",
    )
    entries = frame(
        spark, [("plant", "AA_1", label)], "kind string, entry_key string, label string"
    )
    assert collect_by_key(search(entries, terms), "search_id", "entry_key") == {
        0: "AA_1",
        2: "AA_1",
    }
    candidates = find_candidate_matches(
        entries.selectExpr("7 AS entry", "label AS text"),
        terms.toDF("search_id", "term"),
    )
    assert collect_by_key(candidates, "search_id", "entry") == {0: 7, 1: 7, 2: 7}


def test_indexed_search_matches_scan_search(spark, small_data, monkeypatch):
    scan_results = Counter(search_catalog(spark, small_data).collect())
    monkeypatch.setattr("fluebook.plans.selections.search._MAX_SCANNED_TERMS", 0)
    assert (
        scan_results
        and Counter(search_catalog(spark, small_data).collect()) == scan_results
    )


def test_selection_materialized_size_is_linear_in_filter_list_length(
    spark, monkeypatch
):
    filters = {
        "installation_ids": [f"AA_{n}" for n in range(20_000)],
        "holders": [f"H{2 * n}" for n in range(20_000)],
    }
    selection_rows = [
        {"selection_id": 1, **filters},
        {"selection_id": 2, "holders": ["H3"]},
    ]
    selections = table(spark, "saved_selections", selection_rows)
    installations = [
        installation(f"AA_{n}", account_holder_name=f"H{n}")
        for n in (2, 3, 19_998, 20_000)
    ]
    sites = build_site_profiles(
        table(spark, "installations", installations),
        table(spark, "installation_years", []),
    )
    measurements = []
    monkeypatch.setattr(
        members,
        "measure",
        lambda df: measurements.append(measured := measure(df)) or measured,
    )
    members_df = members.members(selections, sites.selectExpr("*", "'AA11' AS nuts2"))
    assert collect_by_key(members_df, "installation_id", "selection_id") == {
        "AA_2": 1,
        "AA_3": 2,
        "AA_19998": 1,
    }
    assert sum(measurement.n_bytes for measurement in measurements) < 40_000 * 60


def test_sorted_log_key_lookup_skips_most_rows(spark, tmp_path):
    log = SortedLog(spark, str(tmp_path), "key bigint, turn int", ["key"], ["turn"])
    for batch_id in range(10):
        log.append(
            spark.range(100_000).selectExpr("id AS key", f"{batch_id} AS turn"),
            f"batch-{batch_id}",
        )
    lookup_df = log.read_near(frame(spark, [(77,)], "key bigint"), before="batch-9")
    assert sorted(row.turn for row in lookup_df.collect() if row.key == 77) == list(
        range(9)
    )
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
    assert len({path.rpartition("/")[0] for path in lookup_df.inputFiles()}) == 2


def test_incremental_merge_does_not_hash_unchanged_snapshot(
    spark, tmp_path, monkeypatch
):
    data_dir = write_inputs(
        tmp_path / "in", installation_years=[report("AA_1", 2025, 7)]
    )
    monkeypatch.setattr(
        "fluebook.sources.tables.digest",
        lambda df: pytest.fail("The snapshot was hashed."),
    )
    for number in (1, 2):
        write_rows(
            tmp_path / "in/report_filings.parquet",
            "report_filings",
            [filing(number, "AA_1", 2025, number, 0)],
        )
        merged = merge_report_filings(
            spark, data_dir, str(tmp_path / "out"), n_batches=1
        )
    assert collect_by_key(merged, "filing_id", "verified_emissions") == {2: 2}


def test_region_assignment_does_not_shuffle_multi_file_input(
    spark, small_data, tmp_path
):
    installations, shapes = read_inputs(
        spark, small_data, "installations", "region_shapes"
    )
    installations = write_parquet(
        installations.repartition(spark.sparkContext.defaultParallelism),
        str(tmp_path / "register"),
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        region_assignment(get_geocoded_sites(installations), shapes)
    )


def test_top_n_limits_are_applied_before_shuffle(spark, small_data):
    assert "TakeOrderedAndProject" in get_physical_plan(top_emitters(spark, small_data))
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(selection_largest_sites(spark, small_data)),
    )


def test_jobs_return_same_rows_with_broadcast_disabled(spark, tmp_path, as_if_huge):
    data_dir = write_inputs(tmp_path, **make_edge_case_tables(seed=4))
    jobs = discover_jobs()
    job_names = [
        "compare_selections",
        "geocode_audit",
        "industrial_clusters",
        "merge_report_filings",
        "neighbour_totals",
        "operator_identities",
        "search_catalog",
        "site_largest_neighbours",
        "site_lineages",
        "snapshot_diff",
        "stream_sector_totals",
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        results = pool.map(
            lambda name: jobs[name](spark, data_dir).toArrow(), job_names
        )
    for name, result in zip(job_names, results, strict=True):
        assert_same_table(result, compute_expected_result(name, data_dir))
