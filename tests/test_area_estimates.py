"""Test the overlay of drawn areas and regions against a trapezoidal decomposition reference."""

import json
from random import Random

import pyarrow.parquet as pq
import pytest

from fluebook.operators.overlay import build_even_odd_boundaries, compute_polygon_areas
from fluebook.plans.estimates.areas import drawn_area_estimates, intersect_with_regions
from fluebook.sources.commits import published
from tests.building import (
    installation,
    region,
    report,
    ring,
    square,
    jsonstat_file,
    table,
    write_inputs,
)
from tests.comparing import collect_by_key
from tests.odd_tables import make_edge_case_tables
from tests.plain_geometry import reference_area
from tests.statements import compute_expected_result


def close_to(expected):
    return pytest.approx(expected, abs=1e-9)


def reference_intersection_areas(outlines: dict, shapes: list[dict]) -> dict:
    """Return the area of each non-empty intersection, keyed by drawn area and region."""
    intersection_areas = {}
    for shape in shapes:
        geometry = json.loads(shape["geometry_json"])
        polygons = (
            [geometry["coordinates"]]
            if geometry["type"] == "Polygon"
            else geometry["coordinates"]
        )
        rings = [outline for polygon in polygons for outline in polygon]
        min_lat, *_, max_lat = sorted(lat for outline in rings for _, lat in outline)
        for area_id, outline in outlines.items():
            lons, lats = zip(*outline, strict=True)
            if min(lats) < max_lat and max(lats) > min_lat:
                intersection_areas[area_id, shape["nuts_id"]] = reference_area(
                    [[outline], rings], all, min(lons), max(lons)
                )
    return {key: area for key, area in intersection_areas.items() if area > 1e-9}


def test_overlay_handles_self_intersections_holes_and_either_winding_order(
    spark, as_if_huge
):
    rng = Random(3)
    random_rings = [
        [(rng.uniform(7, 13), rng.uniform(7, 13)) for _ in range(n)]
        for n in (3, 4, 5, 9, 20, 50)
    ]
    # A coarse grid produces degenerate cases: overlapping edges, edges on region borders and three-way intersections.
    grid_rings = [
        [(rng.randint(7, 13), rng.randint(8, 11)) for _ in range(n)]
        for n in range(3, 40)
    ]
    sheared_rings = [
        [(lon + lat / 10, lat + lon * 0.3 - 3) for lon, lat in outline]
        for outline in grid_rings
    ]
    outlines = dict(
        enumerate(
            [
                *random_rings,
                *grid_rings,
                *sheared_rings,
                square(8, 8, 12, 12) * 2,
                square(-900, 9, 900, 400),
            ]
        )
    )
    shapes = [
        region(
            "AA11",
            [square(8, 8, 12, 12), square(9, 9, 10, 11)],
            [square(9.2, 9.2, 9.6, 9.6)[::-1]],
        ),
        region(
            "AA12",
            [[[12, 8], [12, 12], [12, 12], [14, 10.3], [12.4, 10], [13, 7]]],
            [square(7, 40, 13, 41)],
        ),
    ]
    areas_df = table(
        spark,
        "drawn_areas",
        [{"area_id": key, "ring": ring(outline)} for key, outline in outlines.items()],
    )
    boundaries_df = build_even_odd_boundaries(areas_df, "area_id")
    expected_areas = {
        key: area
        for key, outline in outlines.items()
        if (area := reference_area([[outline]])) > 1e-11
    }
    assert collect_by_key(
        compute_polygon_areas(boundaries_df, "area_id"), "area_id", "area"
    ) == close_to(expected_areas)
    intersections = intersect_with_regions(
        boundaries_df, table(spark, "region_shapes", shapes)
    ).collect()
    assert {
        (row.area_id, row.nuts2): row.area_deg2 for row in intersections
    } == close_to(reference_intersection_areas(outlines, shapes))


def test_estimates_match_hand_computed_values(spark, tmp_path):
    halves = square(0, 0, 2, 4)[::-1], square(2, 0, 4, 4)
    outlines = [square(-1, -1, 9, 5), *halves, square(3, 3, 5, 6), square(8, 0, 9, 1)]
    data_dir = write_inputs(
        tmp_path / "in",
        drawn_areas=[
            {"area_id": area_id, "ring": ring(outline)}
            for area_id, outline in enumerate([*outlines, []])
        ],
        region_shapes=[
            region("AA11", [square(0, 0, 4, 4), square(0.5, 1, 1.5, 2)]),
            region("AA12", [square(4, 0, 8, 4)[::-1]]),
            region("AA13", [square(0, 5, 8, 6)]),
        ],
        stat_files=[
            jsonstat_file("pop_2024.json", {"AA11": 1500, "AA12": 160, "AA13": 0}),
            jsonstat_file("gdp_2023.json", {"AA11": 0, "AA12": 32}, absent=["AA13"]),
        ],
        installations=[installation("AA_1", 1, 3), installation("AA_2", 4.5, 3.5)],
        installation_years=[report("AA_1", 2025, 1400), report("AA_2", 2025, 260)],
    )
    result_df = drawn_area_estimates(spark, data_dir, str(tmp_path / "out"))
    assert sorted(map(tuple, result_df.collect())) == [
        close_to((0, 60, 2, 31, 1660, 1660, 32, 1, 1660 / 32)),
        close_to((1, 8, 1, 7, 1400, 700, 0, 2, None)),
        close_to((2, 8, 1, 8, 0, 800, 0, 0, None)),
        close_to((3, 6, 3, 4, 260, 110, None, 260 / 110, None)),
        close_to((4, 1, 0, 0, 0, None, None, None, None)),
        close_to((5, 0, 0, 0, 0, None, None, None, None)),
    ]
    published_dir = published(spark, str(tmp_path / "out"))
    intersections = pq.read_table(f"{published_dir}/pieces").to_pylist()
    assert [row["weight"] for row in intersections if row["area_id"] == 0] == [1, 1]
    assert sum(
        row["area_deg2"] for row in intersections if row["area_id"] in (1, 2)
    ) == close_to(15)
    assert set(
        pq.read_table(f"{published_dir}/estimates")["is_estimate"].to_pylist()
    ) == {True}


def test_sample_data_matches_reference_intersections_and_drawn_area_figures(
    spark, small_data, tmp_path
):
    actual = collect_by_key(
        drawn_area_estimates(spark, small_data, str(tmp_path)),
        "area_id",
        "tonnes_2025",
        "area_deg2",
    )
    drawn_areas, shapes = (
        pq.read_table(f"{small_data}/{n}.parquet").to_pylist()
        for n in ("drawn_areas", "region_shapes")
    )
    outlines = {
        row["area_id"]: [(v["lon"], v["lat"]) for v in row["ring"] or []]
        for row in drawn_areas
    }
    outlines = {
        key: vertices
        for key, vertices in outlines.items()
        if len(vertices) > 2 and all(None not in v for v in vertices)
    }
    assert actual == {
        row["area_id"]: close_to(
            (
                row["tonnes_2025"],
                reference_area([[outlines.get(row["area_id"], [(0, 0)])]]),
            )
        )
        for row in compute_expected_result("drawn_area_figures", small_data).to_pylist()
    }
    intersections = pq.read_table(
        f"{published(spark, str(tmp_path))}/pieces"
    ).to_pylist()
    assert {
        (row["area_id"], row["nuts2"]): row["area_deg2"] for row in intersections
    } == close_to(reference_intersection_areas(outlines, shapes))


def test_invalid_rings_intersect_no_regions_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    actual = collect_by_key(
        drawn_area_estimates(
            spark, write_inputs(tmp_path / "odd", **make_edge_case_tables())
        ),
        "area_id",
        "n_regions",
    )
    assert actual == {**dict.fromkeys(range(10), 0), 1: 2, 2: 1, 3: 4, 4: 2}
    assert drawn_area_estimates(spark, write_inputs(tmp_path / "empty")).isEmpty()
