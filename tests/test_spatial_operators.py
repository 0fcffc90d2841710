"""Compare spatial operators with brute-force results. Small leaf sizes force the grid depth of dense urban data."""

import math
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from fluebook.functions.globe import to_cartesian
from fluebook.operators.cell_tree import Grid
from fluebook.operators.hexagons import with_hexagon
from fluebook.operators.polygons import PolygonIndex, aggregate_points_in_rings
from fluebook.operators.proximity import (
    AXES,
    find_top_k_within_radius,
    find_nearest_within_radius,
    find_pairs_within_radius,
    aggregate_within_radius,
    with_spatial_cluster,
)
from tests.building import frame, ring
from tests.comparing import collect_by_key
from tests.geography import haversine, generate_clustered_points

RING_SCHEMA = "ring array<struct<lon: double, lat: double>>"
CLUSTERED_POINTS = generate_clustered_points(Random(5), per_town=60)


@pytest.fixture(scope="module")
def points(spark):
    df = frame(
        spark,
        [(i, *point) for i, point in enumerate(CLUSTERED_POINTS)],
        "id bigint, lon double, lat double",
    )
    return df.withColumns(to_cartesian())


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


def get_edges(outline):
    return zip(outline, outline[1:] + outline[:1], strict=True)


def distance_to_outline(point, outline) -> float:
    def distance_to_edge(a, b):
        start = complex(*a)
        direction = complex(*b) - complex(*a)
        projection = ((complex(*point) - start) / direction).real if direction else 0
        return abs(start + direction * min(max(projection, 0), 1) - complex(*point))

    return min(distance_to_edge(a, b) for a, b in get_edges(outline))


def is_inside(point, outline) -> bool:
    x, y = map(Fraction, point)
    exact_vertices = [tuple(map(Fraction, vertex)) for vertex in outline]
    spanning_edges = [
        (a, b) for a, b in get_edges(exact_vertices) if (a[1] > y) != (b[1] > y)
    ]
    crossings = sum(
        x < a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0]) for a, b in spanning_edges
    )
    return crossings % 2 == 1 and distance_to_outline(point, outline) > 1e-9


def generate_outlines_and_points(rng: Random, n_outlines: int, n_points: int):
    """Generate self-intersecting outlines and points. About half the coordinates lie on grid lines and may coincide."""

    def random_point():
        return tuple(
            rng.choice([rng.randrange(-8, 9) / 2, rng.uniform(-4, 4)]) for _ in range(2)
        )

    outlines = [
        [random_point() for _ in range(rng.randrange(3, 12))] for _ in range(n_outlines)
    ]
    return outlines, [random_point() for _ in range(n_points)] + [
        outline[0] for outline in outlines
    ]


@pytest.mark.parametrize(
    "grid", [Grid(("lon", "lat"), 1.0, 181.0), Grid(("lon", "lat"), 0.5, 2.0)]
)
def test_point_in_polygon_lookup_matches_brute_force(spark, grid):
    outlines, coords = generate_outlines_and_points(
        Random(7), n_outlines=4, n_points=1500
    )
    rings_df = frame(
        spark, enumerate(map(ring, outlines)), f"code int, {RING_SCHEMA}"
    ).withColumn("part", lit(0))
    index = PolygonIndex(rings_df, reach=0.07, grid=grid)
    rows = index.locate(frame(spark, coords, "lon double, lat double")).collect()
    assert len(rows) == len(coords)
    for row in rows:
        containing = [
            code for code, outline in enumerate(outlines) if is_inside(row[:2], outline)
        ]
        distances = [distance_to_outline(row[:2], outline) for outline in outlines]
        nearest = next(
            code
            for code, distance in enumerate(distances)
            if distance <= min(distances) + 1e-9
        )
        assert sorted(row.containing) == containing, row
        assert row.nearest == (
            nearest if min(distances) < 0.07 and not containing else None
        ), row


def test_aggregate_points_in_rings_matches_brute_force(spark, either_join):
    outlines, coords = generate_outlines_and_points(
        Random(8), n_outlines=12, n_points=900
    )
    areas_df = frame(
        spark,
        [(i, ring(outline)) for i, outline in enumerate(outlines)],
        f"area int, {RING_SCHEMA}",
    )
    weighted_df = frame(
        spark,
        [(*point, i) for i, point in enumerate(coords)],
        "lon double, lat double, w bigint",
    )
    actual = collect_by_key(
        aggregate_points_in_rings(
            areas_df, "area", weighted_df, {"w": F.sum}, leaf_size=4
        ),
        "area",
        "w",
    )
    weights_by_area = [
        [i for i, point in enumerate(coords) if is_inside(point, outline)]
        for outline in outlines
    ]
    assert actual == {
        area: sum(weights) for area, weights in enumerate(weights_by_area) if weights
    }


def test_aggregate_within_radius_matches_brute_force(points, either_join):
    totals_df = aggregate_within_radius(
        points.withColumn("weight", col("id") + 1), 6.0, {"weight": F.sum}, leaf_size=4
    )
    actual = collect_by_key(
        points.join(totals_df, list(AXES), "left").fillna(0), "id", "weight"
    )
    for point_id, point in enumerate(CLUSTERED_POINTS):
        weights = [
            i + 1
            for i, other in enumerate(CLUSTERED_POINTS)
            if other != point and haversine(point, other) <= 6
        ]
        assert actual[point_id] == sum(weights)


def test_pairs_within_radius_match_brute_force_to_millimetre_precision(
    points, either_join
):
    rows = find_pairs_within_radius(points, 6.0, chunk_size=7).collect()
    distances = {
        (a, b): haversine(CLUSTERED_POINTS[a], CLUSTERED_POINTS[b])
        for a, b in combinations(range(len(CLUSTERED_POINTS)), 2)
    }
    assert sorted((row.id, row.at_id) for row in rows) == [
        pair for pair, km in distances.items() if km <= 6
    ]
    assert all(abs(row.km - distances[row.id, row.at_id]) < 1e-6 for row in rows)


def test_nearest_neighbour_with_same_key_matches_brute_force(points):
    keyed_df = points.withColumn("kind", col("id") % 2)
    result_df = find_nearest_within_radius(
        keyed_df.filter("id % 3 = 0"),
        keyed_df.filter("id % 3 > 0"),
        3.0,
        ["kind"],
        leaf_size=2,
    )
    for origin_id, nearest_id in collect_by_key(result_df, "id", "nearest").items():
        distances = {
            i: haversine(CLUSTERED_POINTS[origin_id], CLUSTERED_POINTS[i])
            for i in range(origin_id % 2, len(CLUSTERED_POINTS), 2)
            if i % 3
        }
        assert nearest_id == min(
            (
                i
                for i, km in distances.items()
                if km <= min(3, min(distances.values()) + 1e-6)
            ),
            default=None,
        )


def test_spatial_clusters_match_brute_force(points):
    clusters = [{i} for i in range(len(CLUSTERED_POINTS))]
    for a, b in combinations(range(len(CLUSTERED_POINTS)), 2):
        if haversine(CLUSTERED_POINTS[a], CLUSTERED_POINTS[b]) <= 1.5:
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else cluster for i, cluster in enumerate(clusters)
            ]
    rows = (
        with_spatial_cluster(points, 1.5, leaf_size=2)
        .groupBy("component")
        .agg(collect_list("id"))
        .collect()
    )
    assert {frozenset(row[1]) for row in rows} == set(map(frozenset, clusters))


def test_assigns_nearest_hexagon_and_breaks_ties_by_lowest_coordinates(spark):
    rng, row_height = Random(9), 14 * math.sqrt(3)
    boundary_coords = [
        (14.0, 0.0),
        (-14.0, 0.0),
        (7.0, row_height / 2),
        (-7.0, row_height / 2),
        (14.0, row_height / 3),
    ]
    coords = boundary_coords + [
        (rng.uniform(-99, 99), rng.uniform(-99, 99)) for _ in range(300)
    ]
    centres = {
        (q, r): (28 * (q + r / 2), row_height * r)
        for q in range(-8, 9)
        for r in range(-6, 7)
    }
    for row in with_hexagon(frame(spark, coords, "x double, y double"), 28.0).collect():
        distances = {
            hexagon: math.dist(row[:2], centre) for hexagon, centre in centres.items()
        }
        min_distance = min(distances.values())
        assert (row.q, row.r) == min(
            hexagon
            for hexagon, distance in distances.items()
            if distance <= min_distance + 1e-9
        )


def test_top_k_within_radius_matches_brute_force(points):
    result_df = find_top_k_within_radius(
        points,
        points.filter("id % 5 > 0").withColumnRenamed("id", "rank"),
        4.0,
        3,
        leaf_size=4,
    )
    rows = points.join(result_df, list(AXES)).select("id", "rank", "km").collect()
    expected = {}
    for origin_id, point in enumerate(CLUSTERED_POINTS):
        distances = [
            ((origin_id, rank), haversine(point, other))
            for rank, other in enumerate(CLUSTERED_POINTS)
            if rank % 5
        ]
        expected.update([(pair, km) for pair, km in distances if km <= 4.0][:3])
    assert len(rows) == len(expected)
    assert {(row.id, row["rank"]): row.km for row in rows} == pytest.approx(
        expected, abs=1e-6
    )
