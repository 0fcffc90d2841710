"""Test dissolving regions into country outlines against flood-fill and trapezoidal decomposition references."""

import json
from collections import Counter
from itertools import product
from random import Random

import pytest

from fluebook.plans.regions.outlines import (
    build_country_outlines,
    country_outlines,
    compute_outline_metrics,
)
from fluebook.plans.regions.shapes import parse_regions
from fluebook.sources.commits import published
from tests.building import region, square, table, write_inputs
from tests.comparing import collect_by_key, read_output_text
from tests.odd_tables import make_edge_case_tables
from tests.plain_geometry import reference_area
from tests.statements import compute_expected_result


def beside(cell):
    return {
        (cell[0] + dx, cell[1] + dy) for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1))
    }


def find_connected_components(cells):
    """Return the 4-connected components of a set of grid cells."""
    unvisited, components = set(cells), []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier := unvisited & set().union(*map(beside, frontier)):
            component = component | frontier
            unvisited = unvisited - frontier
        components.append(component)
    return components


def collect_outline_measures(spark, shapes, *columns):
    outlines_df = country_outlines(parse_regions(table(spark, "region_shapes", shapes)))
    return collect_by_key(compute_outline_metrics(outlines_df), "country", *columns)


def test_dissolves_adjacent_overlapping_and_corner_touching_rectangles(
    spark, as_if_huge
):
    rng, shapes, expected = Random(1), [], {}
    for country_index in range(40):
        corners = [
            (rng.randrange(9), rng.randrange(9))
            for _ in range(rng.choice((12, 30, 45)))
        ]
        boxes = [
            (x, y, x + rng.choice((1, 1, 1, 3)), y + rng.choice((1, 1, 2)))
            for x, y in corners
        ]
        # Shearing preserves area while introducing slanted borders and floating-point error.
        shear = country_index % 2 * 0.3
        for region_index, box in enumerate(boxes):
            outline = [[x + shear * y, y] for x, y in square(*box)][
                :: rng.choice((1, -1))
            ]
            shapes.append(region(f"{country_index:02}{region_index}", [outline]))
        cells = {
            cell
            for x1, y1, x2, y2 in boxes
            for cell in product(range(x1, x2), range(y1, y2))
        }
        n_holes = sum(
            len(
                find_connected_components(
                    set(product(range(-1, 13), repeat=2)) - component
                )
            )
            - 1
            for component in find_connected_components(cells)
        )
        edge_lengths = [
            (1 + shear**2) ** 0.5 if c[1] == neighbour[1] else 1
            for c in cells
            for neighbour in beside(c) - cells
        ]
        expected[f"{country_index:02}"] = pytest.approx(
            (
                len(find_connected_components(cells)),
                n_holes,
                len(cells),
                sum(edge_lengths),
            )
        )
    assert (
        collect_outline_measures(
            spark, shapes, "n_polygons", "n_holes", "area_deg2", "boundary_deg"
        )
        == expected
    )


def test_outline_area_of_overlapping_triangles_matches_their_union(spark):
    rng = Random(2)
    triangle_groups = [
        [[[rng.uniform(0, 2), rng.uniform(0, 2)] for _ in range(3)] for _ in range(n)]
        for n in range(1, 12)
    ]
    shapes = [
        region(f"{len(group):02}{n}", [triangle])
        for group in triangle_groups
        for n, triangle in enumerate(group)
    ]
    expected = {
        f"{len(group):02}": reference_area([[triangle] for triangle in group], any)
        for group in triangle_groups
    }
    assert collect_outline_measures(spark, shapes, "area_deg2") == pytest.approx(
        expected, rel=1e-9
    )


def test_holes_are_assigned_to_enclosing_polygon_and_rerun_overwrites_features(
    spark, tmp_path, caplog
):
    outer_hole = square(1, 1, 6, 6)
    nested_hole = square(3, 3, 4, 4)
    enclave = square(7, 7, 8, 8)
    shapes = [
        region("EL11", [square(0, 0, 9, 9), outer_hole, enclave, square(7, 1, 8, 2)]),
        region("GR12", [square(2, 2, 5, 5), nested_hole], [square(7, 1, 8, 2)]),
        region("UK11", [enclave[::-1]]),
        region("ZZ11", [[[0, 0], [1, 1], [0, 0]]]),
        *[
            shape
            for shape in make_edge_case_tables()["region_shapes"]
            if shape["cntr_code"] == "XX"
        ],
    ]
    out_dir = str(tmp_path / "out")
    assert build_country_outlines(
        spark, write_inputs(tmp_path / "empty"), out_dir
    ).isEmpty()
    result_df = build_country_outlines(
        spark, write_inputs(tmp_path / "in", region_shapes=shapes), out_dir
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("GB", 1, 1, 0, 1, 4, 7, 8, 7, 8),
        ("GR", 2, 2, 3, 63, 76, 0, 9, 0, 9),
        ("ZZ", 1, 0, 0, 0, 0, None, None, None, None),
    ]
    published_dir = published(spark, out_dir)
    features = {
        f["properties"]["country"]: f
        for f in map(
            json.loads, read_output_text(f"{published_dir}/outlines").splitlines()
        )
    }
    expected_polygons = [
        [square(0, 0, 9, 9), outer_hole[::-1], enclave[::-1]],
        [square(2, 2, 5, 5), nested_hole[::-1]],
    ]
    assert features["GR"]["geometry"] == {
        "type": "MultiPolygon",
        "coordinates": expected_polygons,
    }
    assert collect_by_key(
        spark.read.parquet(f"{published_dir}/regions_left_out"), "code", "country"
    ) == {"XX11": "XX", "XX12": "XX"}
    assert "regions_left_out" in caplog.text


def test_sample_country_areas_equal_sum_of_region_areas(spark, small_data):
    expected_areas, n_region_polygons = Counter(), 0
    for row in compute_expected_result("load_region_shapes", small_data).to_pylist():
        expected_areas[
            {"EL": "GR", "UK": "GB"}.get(row["country"], row["country"])
        ] += row["area_deg2"]
        n_region_polygons += row["n_polygons"]
    actual = build_country_outlines(spark, small_data).collect()
    assert {row.country: row.area_deg2 for row in actual} == pytest.approx(
        expected_areas, rel=1e-9
    )
    assert sum(row.n_polygons for row in actual) < n_region_polygons / 2
