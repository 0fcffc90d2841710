"""Tests for reading each supported input format and for round-tripping outputs."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from fluebook.errors import InputError
from fluebook.plans.regions.shapes import load_region_shapes
from fluebook.plans.regions.statistics import load_indicators
from fluebook.sources.commits import CommitFolder, published
from fluebook.sources.csv_files import read_csv, read_optional_csv, write_csv
from fluebook.sources.documents import read_long_document, write_long_document
from fluebook.sources.inputs import input_fingerprint, read_input, read_inputs
from fluebook.sources.tables import AppendOnlyTable, KeyedTable
from tests.building import (
    frame,
    installation,
    region,
    square,
    jsonstat_file,
    write_inputs,
)
from tests.comparing import collect_by_key, read_csv_rows

ROW_SCHEMA = "key string, time int, note string"


def test_error_lists_all_missing_inputs(spark, tmp_path):
    with pytest.raises(InputError, match="installations, installation_years"):
        read_inputs(spark, str(tmp_path), "installations", "installation_years")


def test_error_lists_missing_columns_for_all_inputs(spark, tmp_path):
    spark.range(1).toDF("search_id").write.parquet(
        str(tmp_path / "search_terms.parquet")
    )
    (tmp_path / "installation_years.csv").write_text(
        "REGISTRY_CODE,INSTALLATION_IDENTIFIER,PERIOD_YEAR,ALLOCATION\n"
    )
    with pytest.raises(
        InputError,
        match="verified_emissions, excluded; search_terms lacks the columns typed_text",
    ):
        read_inputs(spark, str(tmp_path), "installation_years", "search_terms")


def test_reads_yearly_reports_from_csv_with_any_column_order(spark, tmp_path):
    header = "EXCLUDED,NOTE,ALLOCATION,PERIOD_YEAR,VERIFIED_EMISSIONS,INSTALLATION_IDENTIFIER,REGISTRY_CODE"
    lines = [header, 'True,"a, ""b""",5,2025,-1,7,DE', ",,,2024,9,7,NA"]
    (tmp_path / "installation_years.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig"
    )
    rows = read_input(spark, str(tmp_path), "installation_years").collect()
    assert [tuple(row) for row in rows] == [
        ("DE", 7, 2025, -1, 5, True),
        ("NA", 7, 2024, 9, None, None),
    ]


def test_loads_regions_from_geojson_feature_collection(spark, tmp_path):
    polygon_with_hole = region(
        "AA11", [square(0, 0, 4, 4), square(1, 1, 2, 2)], name="Côte"
    )
    multipolygon = region("BB11", [square(0, 0, 1, 1)], [square(5, 5, 7, 6)])
    features = [
        {
            "geometry": json.loads(shape["geometry_json"]),
            "properties": {
                name.upper(): shape[name]
                for name in ("nuts_id", "name_latn", "cntr_code")
            },
        }
        for shape in (polygon_with_hole, multipolygon)
    ]
    (tmp_path / "region_shapes.geojson").write_text(
        json.dumps({"features": features}, indent=1)
    )
    metrics_df = load_region_shapes(spark, str(tmp_path), str(tmp_path / "out"))
    actual = collect_by_key(
        metrics_df, "code", "name", "n_polygons", "n_holes", "n_positions", "area_deg2"
    )
    assert actual == {"AA11": ("Côte", 1, 1, 10, 15.0), "BB11": (None, 2, 0, 10, 3.0)}
    stored_df = spark.read.parquet(f"{published(spark, str(tmp_path / 'out'))}/regions")
    assert (
        stored_df.schema["polygons"].dataType.simpleString()
        == "array<array<array<struct<lon:double,lat:double>>>>"
    )


def test_loads_indicators_from_directory_of_jsonstat_files(spark, tmp_path, caplog):
    (tmp_path / "stat_files").mkdir()
    sparse_file = jsonstat_file(
        "gdp a+b 2023.json", {"AA": 1.5, "CC": None}, absent=["BB"]
    )
    for document in (
        sparse_file,
        jsonstat_file("gdp_2020.json", {"AA": 1}, size=[1, 1, 2]),
    ):
        (tmp_path / "stat_files" / document["file_name"]).write_text(
            document["json_text"].replace(",", ",\n")
        )
    assert collect_by_key(
        load_indicators(spark, str(tmp_path)),
        "geo",
        "file_name",
        "period",
        "value",
        "problem",
    ) == {
        "AA": ("gdp a+b 2023.json", "2023", 1.5, None),
        "CC": ("gdp a+b 2023.json", "2023", None, None),
        "": ("gdp_2020.json", None, None, "wrong_shape"),
    }
    assert "rejected" in caplog.text


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    original = input_fingerprint(spark, write_inputs(tmp_path), "installations")
    assert input_fingerprint(spark, str(tmp_path), "installations") == original
    write_inputs(tmp_path, installations=[installation("AA_1")])
    assert input_fingerprint(spark, str(tmp_path), "installations") != original


def test_csv_round_trip_preserves_special_characters_and_tonne_precision(
    spark, tmp_path
):
    notes = ['say "hi"', "a,b", "two\nlines", "two\r\nlines", "lone\rreturn"]
    notes += [" padded ", "back\\", "#1", "007", "É", ""]
    df = frame(
        spark,
        [(note, 1e-6) for note in notes] + [(None, -2.5e7)],
        "note string, mt double",
    ).coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), df.schema).collect() == df.collect()
    assert read_csv_rows(tmp_path / "out")[:-1] == [
        {"note": note, "mt": "0.000001"} for note in notes
    ]


def test_missing_optional_csv_returns_empty_dataframe(spark, tmp_path):
    df = read_optional_csv(spark, str(tmp_path / "absent"), "id string, n int")
    assert (df.columns, df.count()) == (["id", "n"], 0)


@pytest.mark.parametrize("n_items", [0, 9, 2_000_001])
def test_long_document_round_trips_as_single_valid_json_file(spark, tmp_path, n_items):
    header_df = frame(spark, [("É\n}", None)], "title string, blank int")
    items_df = spark.range(n_items).repartition(3)
    write_long_document(header_df, "items", items_df, "id", str(tmp_path / "out"))
    expected_items = [{"id": i} for i in range(n_items)]
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert json.loads(part_file.read_bytes()) == {
        "title": "É\n}",
        "blank": None,
        "items": expected_items,
    }
    loaded_header_df, loaded_items_df = read_long_document(
        spark, str(tmp_path / "out"), header_df.schema, items_df.schema
    )
    assert (loaded_header_df.collect(), loaded_items_df.count()) == (
        header_df.collect(),
        n_items,
    )


def test_only_completed_commits_are_published(spark, tmp_path):
    commit_folder = CommitFolder(spark, str(tmp_path))
    with pytest.raises(InputError):
        published(spark, str(tmp_path))
    with commit_folder.writing() as first_path:
        Path(first_path).mkdir()
    with pytest.raises(KeyboardInterrupt), commit_folder.writing() as aborted_path:
        Path(aborted_path).mkdir()
        raise KeyboardInterrupt
    assert published(spark, str(tmp_path)) == first_path
    with commit_folder.writing() as second_path:
        Path(second_path).mkdir()
    assert published(spark, str(tmp_path)) == second_path


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="folder name"):
        AppendOnlyTable(spark, str(tmp_path), "id bigint").append(
            spark.range(1), "../elsewhere"
        )


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    for batch_name in ("a", "a", "b"):
        table.append(spark.range(2), batch_name)
    assert (
        table.read().count(),
        table.read(before="b").count(),
        table.read(before="a").count(),
    ) == (4, 2, 0)


@pytest.mark.parametrize("compact_after", [1, 16])
def test_late_upserts_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path, compact_after
):
    table = KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key"], ["time"], compact_after=compact_after
    )
    table.start_from(
        frame(spark, [(key, "first") for key in "aabcc"], "key string, note string")
    )
    batches = [
        [("a", 5, "new"), ("b", 5, None)],
        [("a", 4, "late"), ("b", 4, "late")],
        [("d", 1, "added")],
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            frame(spark, changes, ROW_SCHEMA),
            f"batch-{batch_id}",
            deleted=isnull("note"),
        )
    rows = sorted((row.key, row.note) for row in table.read().collect())
    assert rows == [("a", "new"), ("c", "first"), ("c", "first"), ("d", "added")]
    assert table.snapshot().count() == 5


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.upsert(frame(spark, [("a", 1, "kept")], ROW_SCHEMA), "first")
    two_partition_df = spark.range(2, numPartitions=2)
    failing_df = two_partition_df.selectExpr(
        "'a' AS key", "2 AS time", "if(id = 1, raise_error('stop'), '') AS note"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, "second")
    assert collect_by_key(table.read(), "key", "note") == {"a": "kept"}
    table.upsert(frame(spark, [("a", 0, "retried")], ROW_SCHEMA), "second")
    assert collect_by_key(table.read(), "key", "note") == {"a": "retried"}
