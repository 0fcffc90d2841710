"""Test column expressions against hand-computed values."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit

from fluebook.functions import labels, numbers, rings, text, times
from tests.building import frame, ring, square

RING_TYPE = "array<struct<lon: double, lat: double>>"


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression for each given value of column ``v``."""

    def evaluate(expression, data_type, values):
        df = frame(spark, [(value,) for value in values], f"v {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_null_if_unreported_replaces_only_minus_one(apply):
    assert apply(numbers.null_if_unreported("v"), "bigint", [-1, 0, -2, 7, None]) == [
        None,
        0,
        -2,
        7,
        None,
    ]


def test_parse_decimal_returns_null_for_invalid_input(apply):
    valid = {" 1.5 ": 1.5, "+2": 2.0, "-.5": -0.5, "3.": 3.0, "1.5e+1": 15.0}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1.5d",
        "0x10",
        "1_0",
        "2°",
        "1\n",
        ".",
    ]
    actual = apply(numbers.parse_decimal("v"), "string", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_returns_null_for_overflow_and_non_integers(apply):
    actual = apply(
        numbers.parse_integer("v", "int"),
        "string",
        ["+7", "-007", "2147483648", "1.0", "1 0"],
    )
    assert actual == [7, -7, None, None, None]


def test_rounding_uses_binary_double_value_and_rounds_half_away_from_zero(apply):
    assert apply(
        numbers.round_half_away_from_zero("v", 2),
        "double",
        [1.005, 0.125, -0.125, None],
    ) == [1.0, 0.13, -0.13, None]
    assert apply(numbers.to_megatonnes("v", 3), "bigint", [500_500, 400]) == [0.5, 0.0]


def test_percentages_are_null_for_invalid_operands(apply):
    assert apply(numbers.percent(lit(1), "v"), "bigint", [4, 0, None]) == [
        25.0,
        None,
        None,
    ]
    assert apply(
        numbers.percent_change_if_positive("v", lit(100)), "bigint", [80, 0, -5]
    ) == [-20.0, None, None]


def test_median_of_sorted_array(apply):
    assert apply(
        numbers.sorted_median("v"), "array<bigint>", [[1, 2, 9], [1, 2], [5], []]
    ) == [2.0, 1.5, 5.0, None]


def test_clamp_preserves_null(apply):
    assert apply(numbers.clamp("v", -1.0, 1.0), "double", [-3.0, 0.5, 3.0, None]) == [
        -1.0,
        0.5,
        1.0,
        None,
    ]


def test_sector_requires_exact_code_match(apply):
    actual = apply(
        labels.sector("v"), "string", ["20", "28", "44", "45", " 20", "020", None]
    )
    assert actual == [
        "Power & heat",
        "Iron, steel & metals",
        "Chemicals",
        *["Other"] * 4,
    ]


def test_extract_year_requires_four_leading_digits(apply):
    actual = apply(
        labels.extract_year("v"),
        "string",
        ["2019-06-30", "20190630", "30/06/2019", " 201", "+201", ""],
    )
    assert actual == [2019, 2019, None, None, None, None]


def test_rank_tiers_are_disjoint(apply):
    actual = apply(
        labels.rank_tier("v", col("v"), (20, 100)), "bigint", [20, 21, 101, None]
    )
    assert actual == ["Top 20", "Top 100", "Other emitter 2025", "No 2025 emissions"]


def test_installation_id_is_null_when_identifier_is_null(apply):
    assert apply(labels.build_installation_id(lit("DE"), "v"), "bigint", [1, None]) == [
        "DE_1",
        None,
    ]


def test_folding_normalises_case_and_accents_but_preserves_distinct_letters(apply):
    spellings = [
        "Énergie",
        "E\N{COMBINING ACUTE ACCENT}NERGIE",
        "ΟΔΌΣ",
        "οδος",
        "Łódź",
        "ﬁ",
        None,
    ]
    assert apply(text.folded("v"), "string", spellings) == [
        "energie",
        "energie",
        "οδοσ",
        "οδοσ",
        "łodz",
        "ﬁ",
        None,
    ]


def test_dates_use_utc_regardless_of_session_time_zone(apply):
    timestamps = [
        datetime(2026, 5, 31, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    assert apply(times.utc_date("v"), "timestamp", timestamps) == [
        date(2026, 5, 31),
        date(1969, 12, 31),
    ]
    assert apply(
        times.floor_div_duration(col("v"), timedelta(seconds=1)),
        "bigint",
        [-1, 0, 1_999_999],
    ) == [-1, 0, 1]


def test_ring_area_handles_unclosed_rings_and_either_winding_order(apply):
    closed = square(0, 0, 4, 2)
    variants = [ring(closed), ring(closed[:-1]), ring(closed[::-1])]
    assert apply(expr(rings.ring_area_sql("v")), RING_TYPE, variants) == [8.0] * 3


def test_contains_point_excludes_ring_boundary(spark):
    diamond = ring([(0, 2), (2, 0), (4, 2), (2, 4)])
    expected_by_point = {
        (2.0, 2.0): True,
        (-1.0, 2.0): False,
        (1.0, 1.0): False,
        (2.0, 4.0): False,
        (1.0, 1.000001): True,
    }
    df = frame(
        spark,
        [(diamond, *point) for point in expected_by_point],
        f"ring {RING_TYPE}, lon double, lat double",
    )
    actual = (
        df.withColumn("edges", rings.ring_edges("ring"))
        .select(rings.contains_point("edges"))
        .collect()
    )
    assert [row[0] for row in actual] == list(expected_by_point.values())
