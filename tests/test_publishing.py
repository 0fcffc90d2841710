"""Tests for the outputs of the publishing jobs and the checks that block publication."""

import json
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fluebook.cli import main
from fluebook.errors import CheckFailed, InputError
from fluebook.plans.history.site_years import site_year_table
from fluebook.plans.publication import rebuild
from fluebook.plans.publication.notes import build_source_notes
from fluebook.plans.publication.rebuild import (
    STAGES,
    RebuildRun,
    get_current_release,
    rebuild_all,
)
from fluebook.plans.publication.summary import write_summary
from fluebook.plans.quality.checks import (
    STRICT_SETTING,
    enforce_checks,
    check_row_count_parity,
    run_checks,
    count_duplicate_keys,
)
from fluebook.plans.quality.gate import publication_gate
from fluebook.plans.regions.assignment import build_region_assignment, read_assignment
from fluebook.plans.regions.context import build_context_document
from fluebook.plans.selections.export import export_selections
from fluebook.plans.selections.one_page import build_selection_reports
from fluebook.plans.sites.extract import build_extract
from fluebook.plans.sites.site_table import build_site_table, site_table
from fluebook.plans.sites.tiles import build_map_tiles
from fluebook.sources.commits import CommitFolder, published
from tests.building import (
    frame,
    installation,
    region,
    report,
    square,
    jsonstat_file,
    write_inputs,
    write_rows,
)
from tests.comparing import (
    collect_by_key,
    read_csv_rows,
    recorded_plans,
    read_output_text,
)

SPECIAL_CHARS_NAME = ' Rafinérie "Süd", unit\\1\nyard '

VALID_TABLES = {
    "installations": [
        installation(
            "AA_3", 1, 1, installation_name=SPECIAL_CHARS_NAME, postal_code="00123"
        ),
        installation("AA_1", 2, 2),
        installation("AA_2", 9, 9),
    ],
    "installation_years": [
        report("AA_3", 2025, 1),
        report("AA_2", 2025, 2_500_000),
        report("AA_1", 2020, 9_000_000),
    ],
    "region_shapes": [region("AA11", [square(0, 0, 4, 4)], name="Côte")],
    "stat_files": [
        jsonstat_file("gdp_2023.json", {"AA11": 5.5}),
        jsonstat_file("pop_2024.json", {"AA": 10}),
        jsonstat_file("ghg_2023.json", {"EL": None}),
    ],
    "saved_selections": [
        {"selection_id": 1},
        {"selection_id": 2, "regions": ["AA11"]},
        {"selection_id": 3, "min_mt": 9.0},
    ],
}
NEGATIVE_EMISSIONS_TABLES = {
    **VALID_TABLES,
    "installation_years": [report("AA_1", 2025, -2)],
}
OVERLAPPING_REGIONS_TABLES = {
    **VALID_TABLES,
    "region_shapes": [
        *VALID_TABLES["region_shapes"],
        region("AA10", [square(1.5, 1.5, 3, 3)]),
    ],
}
NO_POPULATION_TABLES = {
    **VALID_TABLES,
    "stat_files": [
        VALID_TABLES["stat_files"][0],
        {"file_name": "ghg_2023.json", "json_text": "{}"},
    ],
}


@pytest.fixture
def inputs(tmp_path):
    return lambda tables: write_inputs(tmp_path / "in", **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("release")
    rebuild_all(
        spark, write_inputs(base_dir / "in", **VALID_TABLES), str(base_dir / "out")
    )
    return {
        stage: Path(path)
        for stage, path in get_current_release(spark, str(base_dir / "out")).items()
    }


def test_extract_is_sorted_by_id_and_has_provenance(release):
    assert pq.read_table(release["extract"] / "extract")[
        "installation_id"
    ].to_pylist() == ["AA_1", "AA_2", "AA_3"]
    provenance = json.loads(read_output_text(release["extract"] / "provenance"))
    assert (provenance["n_rows"], len(provenance["columns"]), provenance["as_of"]) == (
        3,
        26,
        ["2026-05-15"],
    )
    assert provenance["join_key"] == ["registry_code", "installation_identifier"]
    assert pq.read_table(release["extract"] / "sector_profile").num_rows == 1


def test_map_layer_has_display_labels_and_is_sorted_by_emissions(release):
    layer = pq.read_table(release["extract"] / "map_layer")
    assert (layer.num_columns, layer["CO2 last year (Mt)"].to_pylist()) == (
        20,
        [9.0, 2.5, 0.0],
    )


def test_region_assignment_is_sorted_by_id(release):
    rows = read_csv_rows(release["context"] / "region_assignment")
    assert [(row["id"], row["nuts2"]) for row in rows] == [
        ("AA_1", "AA11"),
        ("AA_2", ""),
        ("AA_3", "AA11"),
    ]


def test_context_document_is_keyed_by_code_and_preserves_nulls(release):
    context = json.loads(read_output_text(release["context"] / "context"))
    assert context["regions"] == {
        "AA11": {
            "name": "Côte",
            "country": "AA",
            "gdp_meur_2023": 5.5,
            "pop_2024": None,
        }
    }
    assert context["countries"] == {"GR": {"ghg_mt_2023": None}}
    assert (
        context["coverage"]["assigned"],
        context["coverage"]["regions_missing_pop"],
    ) == (2, ["AA11"])
    assert (context["phaseout"]["factors"]["2030"], context["sources"]["pop_2024"]) == (
        0.515,
        "pop_2024.json",
    )


def test_site_table_is_sorted_by_emissions_and_preserves_values(release):
    rows = read_csv_rows(release["site_data"] / "site_table")
    assert [(row["id"], row["mt_2025"]) for row in rows] == [
        ("AA_2", "2.5"),
        ("AA_3", "0.000001"),
        ("AA_1", ""),
    ]
    assert (
        len(rows[1]),
        rows[1]["name"],
        rows[1]["postal_code"],
        rows[1]["nuts2"],
    ) == (45, SPECIAL_CHARS_NAME, "00123", "AA11")


def test_point_features_are_geojson(release):
    features = [
        json.loads(line)
        for line in read_output_text(
            release["site_data"] / "point_features"
        ).splitlines()
    ]
    assert len(features) == 2
    assert {
        "type": "Feature",
        "id": "AA_2",
        "geometry": {"type": "Point", "coordinates": [9.0, 9.0]},
        "properties": {
            "n": None,
            "h": None,
            "c": "AA",
            "mt": 2.5,
            "r": 1.0,
            "chg": -999.0,
        },
    } in features


def test_summary_is_single_document_with_sorted_lists(release):
    text = read_output_text(release["site_data"] / "summary")
    summary = json.loads(text)
    assert (len(summary), summary["source"]) == (19, {"extract_as_of": "2026-05-15"})
    assert (
        summary["notes"]["years_covered"],
        len(summary["notes"]["hard_to_abate_sectors"]),
    ) == ("2005-2025", 3)
    assert [(site["rank"], site["name"]) for site in summary["top_emitters"]] == [
        (1, None),
        (2, SPECIAL_CHARS_NAME),
    ]
    assert summary["status_counts"] == [
        {"status": "reporting", "n": 2},
        {"status": "stopped", "n": 1},
    ]
    assert "Rafinérie" in text


def test_summary_rankings_share_one_profile_scan(spark, release, tmp_path):
    with recorded_plans(spark) as plans:
        write_summary(
            spark.read.parquet(str(release["extract"] / "profiles")),
            str(tmp_path / "summary"),
        )
    assert "".join(plans[None]).count("FileScan parquet") == 5


def test_site_table_rounds_after_single_range_partitioning(spark, release):
    sites = spark.read.parquet(str(release["extract"] / "profiles"))
    with recorded_plans(spark) as plans:
        site_table(
            sites, read_assignment(spark, str(release["context"] / "region_assignment"))
        )
    _, pre_shuffle_plan = plans[None][0].split("rangepartitioning")
    assert "round(" not in pre_shuffle_plan


def test_restart_skips_completed_stages_and_reruns_partial_stage(
    spark, inputs, out_dir, monkeypatch
):
    def interrupt(*args):
        raise KeyboardInterrupt

    data_dir = inputs(VALID_TABLES)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(rebuild, "write_context", interrupt)
        RebuildRun(spark, data_dir, out_dir).run()
    with pytest.raises(InputError, match="no finished stage context, site_data"):
        RebuildRun(spark, data_dir, out_dir).release()

    resumed_run = RebuildRun(spark, data_dir, out_dir)
    assert resumed_run.run() == list(STAGES[1:])
    assert [tuple(row) for row in resumed_run.release().collect()] == [
        ("AA", 3, 3, 3, 3, 2, 2, 2_500_001)
    ]
    assert RebuildRun(spark, data_dir, out_dir).run() == []

    release_paths = get_current_release(spark, out_dir)
    assert RebuildRun(spark, inputs(OVERLAPPING_REGIONS_TABLES), out_dir).run(
        until="extract"
    ) == ["extract"]
    assert rebuild_all(spark, data_dir, out_dir).isEmpty()
    assert get_current_release(spark, out_dir) == release_paths


def test_invalid_extract_is_returned_but_previous_version_stays_published(
    spark, inputs, out_dir, caplog
):
    build_extract(spark, inputs(VALID_TABLES), out_dir)
    previous_path = published(spark, out_dir)
    assert (
        collect_by_key(
            build_extract(spark, inputs(NEGATIVE_EMISSIONS_TABLES), out_dir),
            "installation_id",
            "em_2025_t",
        )["AA_1"]
        == -2
    )
    assert "non_negative has 1 violations" in caplog.text
    assert published(spark, out_dir) == previous_path
    assert len(list(Path(out_dir).glob("*/map_layer"))) == 1


def test_overlapping_regions_block_publishing_assignment(
    spark, inputs, out_dir, caplog
):
    assert (
        collect_by_key(
            build_region_assignment(spark, inputs(OVERLAPPING_REGIONS_TABLES), out_dir),
            "id",
            "nuts2",
        )["AA_1"]
        == "AA10"
    )
    assert "single_region has 1 violations" in caplog.text
    assert not Path(out_dir).exists()


def test_missing_or_unreadable_statistics_block_publishing_context(
    spark, inputs, out_dir, caplog
):
    entries = build_context_document(spark, inputs(NO_POPULATION_TABLES), out_dir)
    assert collect_by_key(entries, "code", "gdp_meur_2023") == {"AA11": 5.5}
    assert "pop_2024.json is missing, ghg_2023.json is unreadable" in caplog.text
    assert not Path(out_dir).exists()


def test_publication_gate_reports_all_and_only_blocking_failures(spark, inputs):
    with pytest.raises(
        CheckFailed,
        match="^non_negative has 1 violations, single_region has 1 violations$",
    ):
        publication_gate(
            spark,
            inputs(
                {
                    **OVERLAPPING_REGIONS_TABLES,
                    "installation_years": NEGATIVE_EMISSIONS_TABLES[
                        "installation_years"
                    ],
                }
            ),
        )


def test_duplicate_ids_null_ids_and_dropped_rows_are_violations(spark):
    df = frame(spark, [("a",), ("a",), (None,)], "id string")
    with pytest.raises(
        CheckFailed, match="unique has 2 violations, parity has 1 violations"
    ):
        enforce_checks(
            run_checks(df, unique=count_duplicate_keys("id")).union(
                check_row_count_parity("parity", df, df.dropna())
            )
        )


def test_site_table_region_assignment_is_optional(spark, tmp_path, release):
    for name in ("installations", "installation_years"):
        write_rows(tmp_path / f"{name}.parquet", name, VALID_TABLES[name])
    assert set(
        collect_by_key(build_site_table(spark, str(tmp_path)), "id", "nuts2").values()
    ) == {None}
    assigned_sites = build_site_table(
        spark,
        str(tmp_path),
        assignment_path=str(release["context"] / "region_assignment"),
    )
    assert collect_by_key(assigned_sites, "id", "nuts2") == {
        "AA_1": "AA11",
        "AA_2": None,
        "AA_3": "AA11",
    }


def test_assignment_join_preserves_sites_with_duplicate_or_null_ids(
    spark, inputs, release
):
    null_id_site = {**installation("AA_2"), "installation_id": None}
    data_dir = inputs(
        {
            **VALID_TABLES,
            "installations": [installation("AA_3"), installation("AA_3"), null_id_site],
        }
    )
    assigned_sites = build_site_table(
        spark, data_dir, assignment_path=str(release["context"] / "region_assignment")
    )
    assert collect_by_key(assigned_sites, "rank", "id", "nuts2") == {
        1: (None, None),
        2: ("AA_3", "AA11"),
        3: ("AA_3", "AA11"),
    }


def test_export_writes_one_partition_per_non_empty_selection_and_overwrites_on_rerun(
    spark, inputs, out_dir
):
    def read_exports():
        partition_dirs = Path(published(spark, out_dir), "selections").glob(
            "selection_id=*"
        )
        return {
            path.name: sorted((row["id"], len(row)) for row in read_csv_rows(path))
            for path in partition_dirs
        }

    export_selections(spark, inputs(VALID_TABLES), out_dir)
    assert read_exports() == {
        "selection_id=1": [("AA_1", 45), ("AA_2", 45), ("AA_3", 45)],
        "selection_id=2": [("AA_1", 45), ("AA_3", 45)],
    }
    export_selections(
        spark,
        inputs(
            {**VALID_TABLES, "saved_selections": [{"selection_id": 1, "min_mt": 1.0}]}
        ),
        out_dir,
    )
    assert read_exports() == {"selection_id=1": [("AA_2", 45)]}


def test_export_rebalances_only_small_selections(spark, inputs, out_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    tables = {
        "installations": [installation(f"AA_{number}") for number in range(30_000)],
        "installation_years": [
            report(f"AA_{number}", 2025, number) for number in range(0, 30_000, 2)
        ],
        "saved_selections": [
            {"selection_id": 1},
            {"selection_id": 2, "installation_ids": ["AA_1", "AA_2", "AA_900"]},
        ],
    }
    with recorded_plans(spark) as plans:
        export_selections(spark, inputs({**VALID_TABLES, **tables}), out_dir)
    *_, rebalance_plan = plans[None][-1].split("REBALANCE_PARTITIONS_BY_COL")
    assert re.search(r"NOT \(selection_id#\d+L = 1\)", rebalance_plan)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None

    large_dir, small_dir = (
        Path(published(spark, out_dir), "selections", f"selection_id={number}")
        for number in (1, 2)
    )
    assert sorted(row["id"] for row in read_csv_rows(large_dir)) == sorted(
        f"AA_{number}" for number in range(30_000)
    )
    assert {row["id"]: row["rank"] for row in read_csv_rows(small_dir)} == {
        "AA_1": "",
        "AA_2": "14999",
        "AA_900": "14550",
    }
    assert len(list(small_dir.glob("part-*"))) == 1


def test_export_preserves_duplicate_ids_null_ids_and_unranked_sites(
    spark, inputs, out_dir
):
    null_id_site = {**installation("AA_2"), "installation_id": None}
    installations = [
        installation("AA_3"),
        installation("AA_3"),
        null_id_site,
        installation("AA_1"),
        installation("AA_4"),
    ]
    yearly = [*VALID_TABLES["installation_years"], report("AA_4", 2025, 0)]
    tables = {
        "installations": installations,
        "installation_years": yearly,
        "saved_selections": [{"selection_id": 1}],
    }
    rows = (
        export_selections(spark, inputs({**VALID_TABLES, **tables}), out_dir)
        .select("id", "rank")
        .collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        [(None, 1), ("AA_3", 2), ("AA_3", 3), ("AA_1", None), ("AA_4", None)]
    )


def test_site_year_table_is_partitioned_by_year(spark, inputs, out_dir):
    site_year_table(spark, inputs(VALID_TABLES), out_dir)
    assert len(list(Path(published(spark, out_dir), "site_years").glob("year=*"))) == 13


def test_cli_saves_results_and_fails_on_bad_input(
    spark, inputs, out_dir, tmp_path, configure, capsys
):
    configure({STRICT_SETTING: "false"})
    assert (
        main(
            [
                "status_counts",
                inputs(NEGATIVE_EMISSIONS_TABLES),
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "saved").to_pylist() == [
        {"status": "never", "n": 3}
    ]
    assert main(["status_counts", str(tmp_path / "nowhere")]) == 1
    assert (
        main(["build_extract", inputs(NEGATIVE_EMISSIONS_TABLES), "--out-dir", out_dir])
        == 1
    )
    assert "build_extract stopped: non_negative" in capsys.readouterr().err
    assert CommitFolder(spark, out_dir).commits() == []


def test_source_notes_and_context_include_manifest_attribution(spark, inputs, out_dir):
    gdp_attribution = {
        "address": "https://example.org/gdp",
        "licence": "CC BY 4.0",
        "downloaded_on": "2026-07-01",
    }
    data_dir = inputs(
        {
            **VALID_TABLES,
            "source_manifest": [{"source": "gdp_2023.json", **gdp_attribution}],
        }
    )
    build_source_notes(spark, data_dir, out_dir)
    notes = json.loads(read_output_text(f"{published(spark, out_dir)}/source_notes"))
    assert [source["licence"] for source in notes["sources"]] == [
        "CC BY 4.0",
        *[None] * 5,
    ]
    assert (
        "2021-2023" in notes["notes"]["baseline"]
        and "-1" in notes["notes"]["not_reported"]
    )
    build_context_document(spark, data_dir, out_dir)
    attribution = json.loads(read_output_text(f"{published(spark, out_dir)}/context"))[
        "attribution"
    ]
    assert (attribution["gdp_2023.json"], attribution["region_shapes"]) == (
        gdp_attribution,
        dict.fromkeys(gdp_attribution),
    )


def test_writes_one_report_per_selection_and_drops_deleted_selections(
    spark, inputs, out_dir
):
    def build_reports(selections):
        build_selection_reports(
            spark,
            inputs({**VALID_TABLES, "saved_selections": selections}),
            out_dir,
            n_bars=1,
        )
        return {
            f.name: json.loads(read_output_text(f))
            for f in Path(published(spark, out_dir), "reports").glob("selection=*")
        }

    reports = build_reports(VALID_TABLES["saved_selections"])
    bars = [
        bar
        for bar in reports["selection=1"]["selection_breakdowns"]
        if bar["dimension"] == "region"
    ]
    assert [(bar["place"], bar["label"], bar["n_sites"]) for bar in bars] == [
        (1, "", 1),
        (None, None, 2),
    ]
    empty_report = reports["selection=3"]
    assert (
        empty_report["filters"]["min_mt"],
        empty_report["as_of"],
        empty_report["selection_largest_sites"],
    ) == (9.0, "2026-05-15", [])
    assert list(build_reports(VALID_TABLES["saved_selections"][:1])) == ["selection=1"]


def test_map_tiles_contain_visible_sites_and_count_off_map_sites(
    spark, inputs, out_dir
):
    data_dir = inputs(
        {
            **VALID_TABLES,
            "installations": [
                *VALID_TABLES["installations"],
                installation("AA_4", 0, 86),
            ],
        }
    )
    build_map_tiles(spark, data_dir, out_dir, deepest=1)
    published_dir = published(spark, out_dir)
    tile_rows = (
        spark.read.parquet(f"{published_dir}/tiles")
        .select("zoom", "x", "y", "installation_id")
        .collect()
    )
    assert sorted(map(tuple, tile_rows)) == [
        (0, 0, 0, "AA_2"),
        (1, 1, 0, "AA_1"),
        (1, 1, 0, "AA_2"),
        (1, 1, 0, "AA_3"),
    ]
    assert json.loads(read_output_text(f"{published_dir}/coverage")) == {
        "n_sites": 4,
        "n_off_map": 1,
    }
