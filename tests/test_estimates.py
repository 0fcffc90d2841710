"""Test that each approximation stays within its documented error bound of the exact result."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from fluebook.plans.estimates.density import approx_neighbour_density
from fluebook.plans.estimates.operator_counts import approx_operator_counts
from fluebook.plans.estimates.sizes import (
    approx_concentration_by_year,
    approx_emission_quantiles,
)
from fluebook.sources.commits import published
from fluebook.sql import load_sql
from tests.building import installation, report, write_inputs
from tests.comparing import run_sql
from tests.geography import haversine, generate_clustered_points
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, medium_data, tmp_path_factory):
    if request.param == "sample":
        return medium_data
    return write_inputs(
        tmp_path_factory.mktemp("in"),
        **(make_edge_case_tables() if request.param == "odd" else {}),
    )


def query_emitting_years(query_name: str, data_dir: str) -> list[dict]:
    return [
        row
        for row in run_sql(load_sql(query_name), data_dir).to_pylist()
        if (row["tonnes"] or 0) > 0
    ]


def test_quantile_rank_error_is_at_most_half_a_percent(spark, data_dir):
    tonnes_by_group = defaultdict(list)
    for row in query_emitting_years("site_calendar", data_dir):
        for sector in (row["sector"], "*"):
            tonnes_by_group[sector, row["year"]].append(row["tonnes"])
    actual = approx_emission_quantiles(spark, data_dir).collect()
    assert sorted((row.sector, row.year, row.n) for row in actual) == sorted(
        (*key, len(v)) for key, v in tonnes_by_group.items()
    )
    for row in actual:
        values = sorted(tonnes_by_group[row.sector, row.year])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = math.floor((quantile - 0.005) * row.n)
            max_rank = math.ceil((quantile + 0.005) * row.n) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, row.n) - 1]
            )


def test_concentration_error_is_below_bucket_width(spark, data_dir):
    tonnes_by_year = defaultdict(list)
    for row in query_emitting_years("site_years", data_dir):
        tonnes_by_year[row["year"]].append(row["tonnes"])
    actual = approx_concentration_by_year(spark, data_dir).collect()
    assert sorted(row.year for row in actual) == sorted(
        year for year in tonnes_by_year if 2005 <= year <= 2025
    )
    for row in actual:
        values = np.array(sorted(tonnes_by_year[row.year], reverse=True))
        assert (row.n, row.tonnes) == (len(values), values.sum())
        for divisor, estimate in ((100, row.top1_pct), (10, row.top10_pct)):
            assert estimate == pytest.approx(
                100 * values[: math.ceil(row.n / divisor)].sum() / row.tonnes, abs=0.5
            )
        assert row.top1_pct <= row.top10_pct <= 100
        assert row.gini == pytest.approx(
            np.abs(values[:, None] - values).sum() / (2 * row.n * row.tonnes), abs=0.005
        )


def test_operator_counts_roll_up_from_small_stored_sketches(spark, data_dir, tmp_path):
    holders_by_group = defaultdict(list)
    for row in query_emitting_years("site_calendar", data_dir):
        if row["holder"] is not None:
            for key in (
                (row["country"], row["year"]),
                (row["country"], 0),
                ("*", row["year"]),
                ("*", 0),
            ):
                holders_by_group[key].append(row["holder"])
    actual = approx_operator_counts(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(holders)) for key, holders in holders_by_group.items()
    )
    for row in actual:
        assert row.n_operators == pytest.approx(
            len(set(holders_by_group[row.country, row.year])), rel=0.03
        )
    sketches = pq.read_table(
        f"{published(spark, str(tmp_path))}/operator_sketches"
    ).to_pylist()
    assert len(sketches) == sum(
        country != "*" and year != 0 for country, year in holders_by_group
    )
    assert all(len(row["sketch"]) < 17_000 for row in sketches)


def test_density_is_bounded_by_exact_values_at_22_and_28_km(spark, tmp_path):
    points = generate_clustered_points(Random(11), per_town=120, spread=0.12)
    ineligible_sites = [installation("BB_1", *points[0]), installation("BB_2", 0, 91)]
    data_dir = write_inputs(
        tmp_path,
        installations=[
            installation(f"AA_{number}", *point)
            for number, point in enumerate(points, 1)
        ]
        + ineligible_sites,
        installation_years=[
            report(f"AA_{n}", 2025, n) for n in range(1, len(points) + 1)
        ]
        + [report("BB_2", 2025, 5)],
    )
    actual = approx_neighbour_density(spark, data_dir).collect()
    assert sorted(row.tonnes_2025 for row in actual) == list(range(1, len(points) + 1))
    for row in actual:
        site_number = row.tonnes_2025
        distances = {
            n: haversine(points[site_number - 1], point)
            for n, point in enumerate(points, 1)
            if n != site_number
        }
        inner, outer = (
            [tonnes for tonnes, km in distances.items() if km <= radius_km]
            for radius_km in (22, 28)
        )
        assert len(inner) <= row.n_nearby <= len(outer)
        assert sum(inner) <= row.nearby_tonnes <= sum(outer)
