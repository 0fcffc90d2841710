"""Test job outputs against hand-calculated expected values for a register of five sites.

site  operator  sector  region  2013  2021-23  2024  2025  allocated  (megatonnes)
AA_1  Alpha     power   AA11    4     4        4     3     1
AA_2  Alpha     cement  AA11    1     2        -     3     4          ties with AA_1
AA_3  Beta      power   AA12    3     -        -     -     -          last reported 2 Mt in 2019, revoked in 2020
GR_1  Beta      cement  EL11    -     -        1     2     -
GR_2  -         power   none    -     -        -     -     -          never reported
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from fluebook.cli import discover_jobs
from fluebook.plans.sites.map_layer import filter_by_facets
from tests.building import (
    FEED_START,
    filing,
    frame,
    installation,
    region,
    report,
    report_file,
    reports,
    square,
    jsonstat_file,
    update,
    write_inputs,
)

MT = 1_000_000
POWER, CEMENT = "Power & heat", "Cement & lime"
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
HEADER = "REGISTRY_CODE,INSTALLATION_IDENTIFIER,PERIOD_YEAR,VERIFIED_EMISSIONS,ALLOCATION,EXCLUDED"

AA_1 = installation(
    "AA_1", 1, 1, account_holder_name="Alpha", installation_name="Électra"
)
AA_2 = installation(
    "AA_2",
    1,
    1.1,
    account_holder_name="Alpha",
    activity_type_code="29",
    year_of_first_emissions="2005",
)
AA_3 = installation(
    "AA_3", 5, 1, account_holder_name="Beta", permit_revocation_date="2020-03-01"
)
GR_1 = installation("GR_1", 21, -2, account_holder_name="Beta", activity_type_code="29")
GR_2 = installation("GR_2", 50, 86)

TABLES = {
    "installations": [AA_1, AA_2, AA_3, GR_1, GR_2],
    "installation_years": [
        *reports("AA_1", dict.fromkeys(range(2013, 2025), 4 * MT)),
        *reports(
            "AA_2", {2013: MT, 2021: 2 * MT, 2022: 2 * MT, 2023: 2 * MT, 2024: -1}
        ),
        *reports("AA_3", {2013: 3 * MT, 2019: 2 * MT}),
        *reports("GR_1", {2024: MT, 2025: 2 * MT}),
        report("AA_1", 2025, 3 * MT, allocation=MT),
        report("AA_2", 2025, 3 * MT, allocation=4 * MT),
        report("GR_2", 2025, None, excluded=True),
        *(report("AA_9", 2024, tonnes) for tonnes in (0, -5, None)),
    ],
    "region_shapes": [
        region("AA11", [square(0, 0, 4, 4)], name="Côte"),
        region("AA12", [square(4, 0, 8, 4)]),
        region("EL11", [square(20, -4, 24, 0)]),
    ],
    "stat_files": [
        jsonstat_file("gdp_2013.json", {"AA11": 100, "AA12": 100}),
        jsonstat_file(
            "gdp_2023.json", {"AA11": 120, "AA12": 110, "EL11": 0}, label="Product"
        ),
        jsonstat_file("pop_2024.json", {"AA11": 3 * MT}),
        jsonstat_file("ghg_2023.json", {"AA": 24, "EL": 5}),
    ],
    "saved_selections": [
        {"selection_id": 1, "countries": ["AA"]},
        {"selection_id": 2, "sectors": [CEMENT], "min_mt": 2.0, "compare_to": 1},
        {"selection_id": 3, "holders": ["alpha"]},
    ],
    "search_terms": [
        {"search_id": n, "typed_text": text}
        for n, text in enumerate([" ELEC ", "aa11", "%", "ph"])
    ],
    "register_updates": [
        update(1, {**AA_1, "permit_revocation_date": "2026"}, day=1),
        update(2, AA_2, day=1),
        update(3, GR_2, day=2, removed=True),
    ],
    "report_filings": [
        *[filing(1, "AA_1", 2025, MT, day=0, received_at=FEED_START + DAY)] * 2,
        filing(2, "AA_7", 2026, 5, day=0, received_at=FEED_START + DAY + TICK),
        filing(3, "AA_1", 2025, 1_100_000, day=1),
        filing(4, "AA_1", 2025, 1_209_999, day=61),
        filing(5, "AA_1", 2024, 7, day=62, filed_at=FEED_START + 61 * DAY + TICK),
        filing(6, "GR_1", 2025, -2, day=20),
        filing(7, "GR_1", 2025, 9, day=20, withdrawn=True),
    ],
    "report_files": [
        report_file("a.csv", f"{HEADER}\nAA,1,2026,1,,\nGR,1,2026,8,,\nZZ,1,2026,8,,"),
        report_file(
            "b.csv", f"{HEADER}\nAA,1,2026,2,,\nAA,1,2026,2400000,,\nGR,1,2026,-1,,"
        ),
    ],
}

# Job name -> (filter condition, columns to select, expected rows).
EXPECTED_RESULTS = {
    "headline_totals": ("true", "*", [(5, 4, 3, 8.0)]),
    "sector_breakdown": (
        "true",
        "*",
        [(CEMENT, 2, 2, 5.0, 1.0, 40.0, 62.5), (POWER, 3, 1, 3.0, 4.0, 60.0, 37.5)],
    ),
    "sector_profile": (
        "n_installations = 2",
        "*",
        [(CEMENT, 2, 2, 5.0, -2.0, 1.1, 1.0, 21.0, 0)],
    ),
    "top_countries": ("true", "*", [("AA", 3, 6.0), ("GR", 2, 2.0)]),
    "yearly_series": (
        "year IN (2013, 2024, 2025)",
        "*",
        [(2013, 8.0, 3, 0), (2024, 5.0, 2, 0), (2025, 8.0, 3, 1)],
    ),
    "long_run_trend": ("true", "*", [(8.0, 8.0, 0.0)]),
    "closures_by_year": ("true", "*", [(2020, 1, 2.0)]),
    "last_year_histogram": ("true", "*", [(2019, 1)]),
    "change_by_sector": (
        "true",
        "*",
        [(CEMENT, 1, 2.0, 3.0, 50.0, 1.0), (POWER, 1, 4.0, 3.0, -25.0, -1.0)],
    ),
    "hard_to_abate_core": ("true", "*", [(2, 5.0, 2.0, 3.0, 50.0)]),
    "allocation_by_sector": ("true", "*", [(CEMENT, 4.0, 5.0), (POWER, 1.0, 3.0)]),
    "peer_ranks": (
        "true",
        "installation_id overall_rank country_rank sector_rank country_peers sector_peers",
        [("AA_1", 1, 1, 1, 2, 1), ("AA_2", 2, 2, 1, 2, 2), ("GR_1", 3, 1, 2, 1, 2)],
    ),
    "site_cards": (
        "tonnes_2025 > 0",
        "installation_id vs_2024_pct vs_baseline_pct coverage_pct balance_t",
        [
            ("AA_1", -25, -25, 100 / 3, -2 * MT),
            ("AA_2", None, 50, 400 / 3, MT),
            ("GR_1", 100, None, 0, -2 * MT),
        ],
    ),
    "site_largest_neighbours": (
        "true",
        "*",
        [
            ("AA_1", 1, "AA_2", None, 3 * MT, 11.119492664),
            ("AA_2", 1, "AA_1", "Électra", 3 * MT, 11.119492664),
        ],
    ),
    "search_catalog": (
        "true",
        "search_id kind label n_sites tonnes_2025",
        [
            (0, "plant", "Électra", 1, 3 * MT),
            (1, "region", "Côte", 2, 6 * MT),
            (3, "operator", "Alpha", 2, 6 * MT),
        ],
    ),
    "selection_extents": (
        "true",
        "*",
        [
            (1, 3, 2, 1.0, 5.0, 1.0, 1.1),
            (2, 2, 2, 1.0, 21.0, -2.0, 1.1),
            (3, 0, 0, None, None, None, None),
        ],
    ),
    "selection_kpis": (
        "true",
        "selection_id n_sites n_closed share_pct coverage_pct chg_pct national_share_pct",
        [
            (1, 3, 1, 75, 500 / 6, 0, 25),
            (2, 2, 0, 62.5, 80, 50, None),
            (3, 0, 0, 0, None, None, None),
        ],
    ),
    "selection_breakdowns": (
        "selection_id = 1 AND dimension = 'sector'",
        "place label n_sites share_pct",
        [(1, CEMENT, 1, 50), (2, POWER, 2, 50)],
    ),
    "selection_timelines": (
        "selection_id > 1 AND year IN (2013, 2025)",
        "selection_id year emitted_t allocated_t coverage_pct",
        [
            (2, 2013, MT, None, None),
            (2, 2025, 5 * MT, 4 * MT, 80),
            (3, 2013, 0, None, None),
            (3, 2025, 0, 0, None),
        ],
    ),
    "selection_phaseout": (
        "year = 2030",
        "selection_id covered_t projected_t coverage_pct",
        [(1, 4 * MT, 3.06 * MT, 51), (2, 4 * MT, 2.06 * MT, 41.2), (3, 0, 0, None)],
    ),
    "compare_selections": (
        "measure = 'share_pct'",
        "*",
        [(2, 1, "share_pct", 75, 62.5, -12.5, 1)],
    ),
    "compare_breakdowns": (
        "dimension = 'country'",
        "label a_sites b_sites difference_t",
        [("AA", 3, 1, -3 * MT), ("GR", 0, 1, 2 * MT)],
    ),
    "regional_intensity": (
        "true",
        "nuts2 n_sites t_per_capita t_per_meur",
        [("AA11", 2, 2, 50_000), ("AA12", 1, None, 0), ("EL11", 1, None, None)],
    ),
    "national_share": ("true", "*", [("AA", 6 * MT, 24, 25), ("GR", 0, 5, 0)]),
    "regional_decoupling": (
        "true",
        "nuts2 closed_2013_t emissions_pct gdp_pct verdict",
        [
            ("AA11", 0, 20, 20, "coupled"),
            ("AA12", 3 * MT, -100, 10, "absolute"),
            ("EL11", 0, None, None, "unknown"),
        ],
    ),
    "yearly_data_audit": (
        "n_orphans > 0",
        "*",
        [("AA", 2024, 5, 1, 1, 1, 1, 1, 2, 1, 3)],
    ),
    "register_audit": ("true", "*", [("AA_2", "first_year_differs", 2013)]),
    "geocode_audit": ("true", "*", [("GR_2", "GR", "no_region", 86, 50, None)]),
    "operator_portfolios": (
        "true",
        "*",
        [
            ("Alpha", 2, 1, 0, 6 * MT, 5 * MT, 0, "AA_1", 1),
            ("Beta", 2, 2, 1, 2 * MT, 0, None, "GR_1", 2),
        ],
    ),
    "site_year_table": (
        "installation_id = 'AA_3' AND year BETWEEN 2018 AND 2020 OR installation_id = 'GR_1' AND year IN (2023, 2025)",
        "year status rank places_gained",
        [
            (2018, "stopped", None, None),
            (2019, "reporting", 2, None),
            (2020, "closed", None, None),
            (2023, "never", None, None),
            (2025, "reporting", 3, -1),
        ],
    ),
    "emissions_cube": (
        "country = '*' AND sector = '*' AND year IN (0, 2025)",
        "year tonnes allocated_t n_sites n_operators",
        [(0, 69 * MT, 5 * MT, 4, 2), (2025, 8 * MT, 5 * MT, 3, 2)],
    ),
    "balanced_panel_trend": (
        "year IN (2013, 2025)",
        "*",
        [(POWER, 2013, 1, 4 * MT, 100, 400 / 7), (POWER, 2025, 1, 3 * MT, 75, 100)],
    ),
    "change_decomposition": (
        "year IN (2014, 2025)",
        "year sector entered_t closed_t other_exit_t rose_t fell_t",
        [
            (2014, CEMENT, 0, 0, -MT, 0, 0),
            (2014, POWER, 0, -3 * MT, 0, 0, 0),
            (2025, CEMENT, 3 * MT, 0, 0, MT, 0),
            (2025, POWER, 0, 0, 0, 0, -MT),
        ],
    ),
    "snapshot_diff": (
        "true",
        "installation_id change_kind new_status delta_t",
        [
            ("AA_1", "changed", "closed", -1_790_001),
            ("GR_1", "changed", "stopped", -2 * MT),
            ("GR_2", "dropped", None, 0),
        ],
    ),
    "register_history": (
        "version > 1 OR valid_to IS NOT NULL",
        "installation_id version update_id removed",
        [
            ("AA_1", 1, None, False),
            ("AA_1", 2, 1, False),
            ("GR_2", 1, None, False),
            ("GR_2", 2, 3, True),
        ],
    ),
    "restated_totals": (
        "n_restated > 0 AND month < '2026-08'",
        "country month delta_t",
        [
            ("AA", "2026-05", -1_900_000),
            ("AA", "2026-06", -1_900_000),
            ("AA", "2026-07", -1_790_001),
            ("GR", "2026-06", -2 * MT),
            ("GR", "2026-07", -2 * MT),
        ],
    ),
    "filings_by_operator_of_record": (
        "filing_id IN (1, 2, 3, 7)",
        "filing_id update_id holder standing",
        [
            (1, None, "Alpha", "active"),
            (3, 1, "Alpha", "revoked"),
            (7, None, "Beta", "active"),
        ],
    ),
    "build_provisional_year": (
        "n_expected > 0",
        "country sector tonnes_2026 n_missing chg_pct compared_pct",
        [
            ("AA", CEMENT, 0, 1, None, 0),
            ("AA", POWER, 2_400_000, 0, -20, 100),
            ("GR", CEMENT, 0, 1, None, 0),
        ],
    ),
    "build_map_tiles": (
        "zoom < 2",
        "*",
        [
            (0, 0, 0, 4, 3, 8 * MT, 3),
            (1, 1, 0, 3, 2, 6 * MT, 2),
            (1, 1, 1, 1, 1, 2 * MT, 1),
        ],
    ),
    "build_source_notes": (
        "source IN ('gdp_2023.json', 'installation_years')",
        "*",
        [
            ("gdp_2023.json", "Product", "2023", 3, None),
            ("installation_years", None, "2013-2025", 27, None),
        ],
    ),
    "stream_screen_filings": (
        "filing_id IN (1, 2, 6)",
        "filing_id verdict known",
        [(1, "accepted", True), (2, "bad_year", False), (6, "negative_amount", True)],
    ),
    "stream_current_reports": (
        "true",
        "period_year filing_id verified_emissions n_filings",
        [(2024, 5, 7, 1), (2025, 4, 1_209_999, 3)],
    ),
    "stream_daily_filings": (
        "n_filings > 1",
        "*",
        [
            ("AA", date(2026, 5, 20), 2, 2, 0, 1, 86_400),
            ("AA", date(2026, 7, 20), 2, 1, 0, 0, 86_399),
            ("GR", date(2026, 6, 9), 2, 1, 1, 0, 0),
        ],
    ),
    "stream_revision_alerts": (
        "true",
        "filing_id previous_filing_id change_pct",
        [(3, 1, 10)],
    ),
    "stream_filings_after_revocation": (
        "true",
        "update_id filing_id",
        [(1, 3), (1, 4)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the jobs for the selected tests concurrently and return their futures, keyed by job name."""
    data_dir = write_inputs(tmp_path_factory.mktemp("in"), **TABLES)
    jobs = discover_jobs()

    def run_job(name):
        condition, columns, _ = EXPECTED_RESULTS[name]
        return sorted(
            map(
                tuple,
                jobs[name](spark, data_dir)
                .filter(condition)
                .selectExpr(*columns.split())
                .collect(),
            )
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_output_matches_expected_rows(results, name):
    assert results[name].result() == [
        pytest.approx(row, abs=1e-6) for row in EXPECTED_RESULTS[name][2]
    ]


def test_filter_by_facets_combines_filters_with_inclusive_ranges(spark):
    df = frame(
        spark,
        [("a", 0.05), ("b", 5.0), ("c", 1.0), ("a", 5.001), ("a", None)],
        "sector string, mt double",
    )
    filtered_df = filter_by_facets(
        df, {"sector": ["a", "b"], "mt": []}, {"mt": (0.05, 5.0)}
    )
    assert sorted(map(tuple, filtered_df.collect())) == [("a", 0.05), ("b", 5.0)]


def test_summary_document_sections_are_consistent(spark, small_data):
    rows = discover_jobs()["build_summary_document"](spark, small_data).collect()

    def get_values(section, field):
        matches = [
            (row.item, row.number)
            for row in rows
            if (row.section, row.field) == (section, field)
        ]
        return [
            number for _, number in sorted(matches, key=lambda pair: pair[0].zfill(9))
        ]

    n_sites, n_emitters = (
        get_values("headline_totals", field)[0]
        for field in ("installations", "emitting_2025")
    )
    assert (
        sum(get_values("sector_breakdown", "n"))
        == sum(get_values("status_counts", "n"))
        == n_sites
    )
    shares = get_values("concentration_shares", "share_pct")
    curve = get_values("lorenz_curve", "pct_co2")
    assert (shares, curve, shares[-1], curve[-1]) == (
        sorted(shares),
        sorted(curve),
        100,
        100,
    )
    assert len(curve) == 20 + -(-n_emitters // 50)
    exit_counts = [
        get_values("exit_cohorts", reason)[0]
        for reason in ("revoked", "excluded_later", "unexplained")
    ]
    counts = {(row.section, row.item): row.number for row in rows if row.field == "n"}
    assert (
        sum(exit_counts)
        == get_values("exit_cohorts", "total")[0]
        == counts["last_year_histogram", "2020"]
    )
    assert sum(get_values("closures_by_year", "n")) <= counts["status_counts", "closed"]
    assert (
        sum(get_values("change_by_sector", "n"))
        == get_values("change_summary", "installations")[0]
        <= n_emitters
    )
