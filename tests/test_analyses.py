"""Test life tables, FIFO matching, bootstrapping, segmentation and skylines against reference results."""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from fluebook.operators import ranking
from fluebook.operators.bootstrap import compute_bootstrap_sums
from fluebook.operators.matching import match_amounts_fifo
from fluebook.operators.segmentation import with_segments
from fluebook.operators.skyline import compute_skyline
from fluebook.plans.estimates.intervals import (
    bootstrap_change_intervals,
    change_intervals,
)
from fluebook.plans.history.level_shifts import site_level_shifts
from fluebook.plans.history.lifetimes import site_survival
from fluebook.plans.sites.profile import load_sites
from tests.building import frame, installation, report, reports, write_inputs
from tests.comparing import collect_by_key, get_physical_plan, recorded_plans
from tests.odd_tables import make_edge_case_tables


def test_life_table_matches_hand_computed_values(spark, tmp_path):
    report_years = {
        1: (2020, 2021),
        2: (2018, 2020),
        3: (2023, 2025),
        4: (2010, 2014),
        5: (2012, 2014),
        6: (2025, 2026),
    }
    overrides = {
        1: {"permit_revocation_date": "2022-01-01", "year_of_first_emissions": "2030"},
        3: {"permit_revocation_date": "2026-01-01", "year_of_first_emissions": "0"},
        5: {"year_of_first_emissions": "2010.0"},
        6: {"year_of_first_emissions": "2018"},
    }
    yearly_reports = [
        report(f"AA_{number}", year, 9)
        for number, years in report_years.items()
        for year in years
    ]
    yearly_reports += [
        report("AA_2", 2022, -1, excluded=True),
        report("AA_4", 2026, 0, excluded=True),
        report("AA_7", 2020, 0),
    ]
    installations = [
        installation(f"AA_{number}", **overrides.get(number, {}))
        for number in range(1, 8)
    ]
    result_df = site_survival(
        spark,
        write_inputs(
            tmp_path, installations=installations, installation_years=yearly_reports
        ),
    )
    assert sorted(row[1:] for row in result_df.collect()) == [
        (1, 4, 0, 0, 0, 0, 1, 0, 0, 0),
        (2, 4, 0, 1, 0, 0, 3 / 4, 1 / 4, 0, 0),
        (3, 4, 1, 0, 1, 0, 9 / 16, 1 / 4, 3 / 16, 0),
        (4, 2, 0, 0, 0, 0, 9 / 16, 1 / 4, 3 / 16, 0),
        (5, 2, 0, 0, 0, 2, 0, 1 / 4, 3 / 16, 9 / 16),
        (8, 1, 1, 0, 0, 0, 0, 1 / 4, 3 / 16, 9 / 16),
    ]


def reference_matching(rows):
    matches = []
    for group in {row[0] for row in rows}:
        supply, demand = (
            [[key, abs(n)] for g, key, n in rows if g == group and n * sign > 0]
            for sign in (1, -1)
        )
        while supply or demand:
            heads = [
                queue[0] if queue else [None, math.inf] for queue in (supply, demand)
            ]
            amount = min(head[1] for head in heads)
            matches.append((group, heads[0][0], heads[1][0], amount))
            for head in heads:
                head[1] -= amount
            supply, demand = (
                queue[1:] if queue and not queue[0][1] else queue
                for queue in (supply, demand)
            )
    return matches


def test_fifo_matching_equals_reference_and_splits_skewed_group_across_partitions(
    spark, configure, as_if_huge, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "12"})
    rng = Random(0)
    sorted_dfs = []
    original_materialize = ranking.materialize
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: sorted_dfs.append(sorted_df := original_materialize(df))
        or sorted_df,
    )
    rows = [
        (rng.choice([0, rng.randrange(300)]), key, rng.randint(-5, 5))
        for key in range(1, 3000)
    ]
    rows.insert(0, (0, 0, 1500))
    actual = match_amounts_fifo(
        frame(spark, rows, "owner int, key int, amount long"), "owner", "key", ["key"]
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_matching(rows)) and len(
        actual
    ) <= len(rows)
    partition_sizes = [
        row["count"]
        for df in sorted_dfs
        for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(rows) / 6


def test_bootstrap_sums_match_reference_and_are_identical_across_partitionings(spark):
    rng = Random(1)
    rows = [
        (key, "ab"[key % 3 > 0], rng.lognormvariate(12, 4) + 16) for key in range(60)
    ]
    input_df = frame(spark, rows, "key int, kind string, amount double")
    draws_df = input_df.selectExpr("*", "explode(sequence(1, 40)) AS draw")
    resamples = {}
    for _, kind, amount, draw, row_hash in draws_df.selectExpr(
        "*", "xxhash64(xxhash64(7L, key), draw)"
    ).collect():
        uniform, weight = row_hash % 2**64 / 2**64, 0
        while (uniform := uniform - math.exp(-1) / math.factorial(weight)) >= 0:
            weight += 1
        for group in (kind, None):
            resamples.setdefault((group, draw), []).extend([amount] * weight)
    partitioned_dfs = input_df.coalesce(1), input_df.repartition(
        7, "amount"
    ).sortWithinPartitions("amount")
    first, second = (
        set(compute_bootstrap_sums(df, "key", "kind", ["amount"], 40, 7).collect())
        for df in partitioned_dfs
    )
    assert first == second
    expected = {
        key: pytest.approx((len(amounts), math.fsum(amounts)), rel=1e-14)
        for key, amounts in resamples.items()
    }
    assert {
        (row.kind, row.draw): (row.n, row.amount) for row in first if row.draw
    } == expected


def test_confidence_intervals_match_quantiles_of_larger_bootstrap(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **make_edge_case_tables())
    comparable_df = load_sites(spark, data_dir).filter("change IS NOT NULL")
    sites = comparable_df.select("sector", "tonnes_2025", "baseline").collect()
    actual = change_intervals(spark, data_dir).collect()
    assert {row.sector for row in actual} == {site.sector for site in sites} | {"*"}
    for row in actual:
        amounts = np.array(
            [site[1:] for site in sites if row.sector in (site.sector, "*")]
        )
        sums = np.random.default_rng(0).poisson(1, (100_000, len(amounts))) @ amounts
        tonnes, baselines = sums[sums[:, 1] > 0].T
        bounds = (
            np.quantile(
                100 * (tonnes - baselines) / baselines, [0.005, 0.055, 0.945, 0.995]
            )
            + [-1e-6, 1e-6] * 2
        )
        assert (
            bounds[0] <= row.low_pct <= bounds[1]
            and bounds[2] <= row.high_pct <= bounds[3]
        )
        assert (row.n, row.chg_pct) == pytest.approx(
            (len(amounts), 100 * (np.divide(*amounts.sum(axis=0)) - 1))
        )


def test_single_site_has_zero_width_interval_and_empty_input_returns_no_rows(spark):
    schema = "installation_id string, sector string, tonnes_2025 long, baseline double, change double"
    sites_df = frame(spark, [("AA_1", "Other", 5, 20.0, -75.0)], schema)
    expected = [-75.0] * 3
    assert sorted(map(tuple, bootstrap_change_intervals(sites_df).collect())) == [
        ("*", 1, *expected),
        ("Other", 1, *expected),
    ]
    assert bootstrap_change_intervals(sites_df.filter("change > 0")).isEmpty()


def reference_segment_bounds(series, min_length, penalty):
    costs = {}
    for n_cuts in range(len(series)):
        for cuts in combinations(range(1, len(series)), n_cuts):
            segments = [
                series[start:end] for start, end in pairwise([0, *cuts, len(series)])
            ]
            if min(map(len, segments)) >= min_length:
                costs[cuts] = penalty * n_cuts + sum(
                    (v - sum(s) / len(s)) ** 2 for s in segments for v in s
                )
    min_cost = min(costs.values(), default=0)
    return [
        0,
        *next((cuts for cuts, cost in costs.items() if cost <= min_cost + 1e-9), ()),
        len(series),
    ]


@pytest.mark.parametrize(("min_length", "penalty"), [(3, 0.5), (2, 0), (1, 1)])
def test_segmentation_matches_exhaustive_search_including_ties(
    spark, min_length, penalty
):
    rng = Random(min_length)
    series = [[float(rng.randrange(3)) for _ in range(n % 11)] for n in range(120)]
    series += [[rng.gauss(20, 1) for _ in range(11)] for _ in range(20)] + [
        [0.1] * 9,
        [0, 0, 0, 0.5, 1, 1, 1],
    ]
    input_df = frame(spark, enumerate(series), "key int, series array<double>")
    result_df = with_segments(input_df, "series", min_length, penalty)
    assert collect_by_key(result_df, "key", "limits") == {
        key: reference_segment_bounds(s, min_length, penalty)
        for key, s in enumerate(series)
    }


def test_level_shift_is_dated_after_gap_and_single_year_outlier_is_ignored(
    spark, tmp_path
):
    tonnes_by_year = dict(
        zip(
            range(2013, 2022), [800, 1000, 1250, 0, -1, 100, 100, 100, 100], strict=True
        )
    )
    yearly_reports = reports("AA_1", tonnes_by_year) + reports(
        "AA_2", dict.fromkeys(range(2013, 2026), 100) | {2019: 200}
    )
    installations = [installation("AA_1"), installation("AA_2")]
    data_dir = write_inputs(
        tmp_path, installations=installations, installation_years=yearly_reports
    )
    (shift,) = site_level_shifts(spark, data_dir).collect()
    assert tuple(shift) == pytest.approx(("AA_1", 2018, 3, 4, 1000, 100, -90))


def test_skyline_matches_pairwise_comparison_and_avoids_single_partition(
    spark, as_if_huge
):
    rng = np.random.default_rng(0)
    points_2d = rng.integers(0, 40, (700, 2))
    point_sets = {
        "spread": rng.integers(0, 1000, (600, 3)),
        "tied": rng.integers(0, 5, (300, 3)),
        "nearly all unbeaten": np.column_stack(
            [points_2d, rng.integers(0, 2, 700) - points_2d.sum(axis=1)]
        ),
        None: np.column_stack([np.zeros(200, int), points_2d[:200]]),
        "alone": np.ones((2, 3), int),
    }
    rows = [
        (name, *point)
        for name, points in point_sets.items()
        for point in points.tolist()
    ]
    dominated = [
        (
            (point_sets[name] >= point).all(axis=1)
            & (point_sets[name] > point).any(axis=1)
        ).any()
        for name, *point in rows
    ]
    with recorded_plans(spark) as plans:
        input_df = frame(
            spark, [*rows, ("alone", 9, None, 9)], "kind string, a long, b long, c long"
        )
        result_df = compute_skyline(input_df, ["a", "b", "c"], ["kind"], leaf_size=12)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        r for r, is_dominated in zip(rows, dominated, strict=True) if not is_dominated
    )
    assert "SinglePartition" not in "".join(
        [*plans[None], get_physical_plan(result_df)]
    )
