"""Pairwise comparison of selections. Selection B references selection A in ``compare_to``; the two may overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from fluebook.functions.columns import parse_exprs, aliased_columns
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize
from fluebook.plans.selections.answers import (
    KEY_METRIC_COLUMNS,
    TIMELINE_COLUMNS,
    aggregate_by_dimension,
    compute_key_metrics,
    compute_timelines,
)
from fluebook.plans.selections.members import load_selections, members
from fluebook.plans.sites.profile import TONNES
from fluebook.sources.inputs import read_input

MEASURES = (
    "n_sites",
    "n_closed",
    TONNES,
    "allocated_t",
    "share_pct",
    "coverage_pct",
    "chg_pct",
    "t_per_capita",
    "t_per_meur",
    "national_share_pct",
)

_PAIR_KEY = ["b_selection_id", "a_selection_id"]


def get_comparison_pairs(selections: DataFrame) -> DataFrame:
    """Return ``(b_selection_id, a_selection_id)`` for each selection that references an existing selection."""
    pairs = selections.selectExpr(
        "selection_id AS b_selection_id", "compare_to AS a_selection_id"
    )
    existing_ids = selections.selectExpr("selection_id AS a_selection_id")
    return pairs.join(existing_ids, "a_selection_id", "left_semi").select(_PAIR_KEY)


def count_shared_sites(pairs: DataFrame, member_sites: DataFrame) -> DataFrame:
    """Count the sites that belong to both selections of each pair, as ``n_shared``."""
    pair_members = _join_pair_sides(
        member_sites.select("selection_id", "installation_id"), pairs
    )
    sides_per_site = pair_members.groupBy(*_PAIR_KEY, "installation_id").count()
    return sides_per_site.groupBy(_PAIR_KEY).agg(
        expr("count_if(count = 2) AS n_shared")
    )


def compare_key_figures(
    pairs: DataFrame, metrics: DataFrame, member_sites: DataFrame
) -> DataFrame:
    """Return one row per pair and key metric with the difference B - A, in percentage points for percentages."""
    metric_values = metrics.select(
        "selection_id",
        *parse_exprs(*[f"double({name}) AS {name}" for name in MEASURES]),
    )
    paired_metrics = (
        _join_pair_sides(
            metric_values.unpivot("selection_id", None, "measure", "value"), pairs
        )
        .groupBy(*_PAIR_KEY, "measure")
        .agg(
            *parse_exprs(
                *[
                    f"max(value) FILTER (WHERE side = '{side}') AS {side}_value"
                    for side in "ab"
                ]
            )
        )
        .withColumn("difference", expr("b_value - a_value"))
    )
    return paired_metrics.join(
        count_shared_sites(pairs, member_sites), _PAIR_KEY, "left"
    ).fillna(0, ["n_shared"])


def paired_bars(selections: DataFrame, member_sites: DataFrame) -> DataFrame:
    """Compare each pair's breakdowns by dimension and label, including their timelines as the ``year`` dimension."""
    column_mapping = {
        "dimension": "'year'",
        "label": "string(year)",
        "n_sites": "n_emitting",
        TONNES: "emitted_t",
    }
    yearly_breakdown = compute_timelines(selections, member_sites).select(
        "selection_id", *aliased_columns(column_mapping)
    )
    side_sums = {
        "a_sites": "sum(if(side = 'a', n_sites, 0))",
        "b_sites": "sum(if(side = 'b', n_sites, 0))",
        "a_tonnes": f"sum(if(side = 'a', {TONNES}, 0))",
        "b_tonnes": f"sum(if(side = 'b', {TONNES}, 0))",
    }
    return (
        _join_pair_sides(
            aggregate_by_dimension(member_sites).unionByName(yearly_breakdown),
            get_comparison_pairs(selections),
        )
        .groupBy(*_PAIR_KEY, "dimension", "label")
        .agg(*aliased_columns(side_sums))
        .withColumn("difference_t", col("b_tonnes") - col("a_tonnes"))
    )


def compare_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics of each pair of selections and their differences."""
    selections, sites = load_selections(spark, data_dir, KEY_METRIC_COLUMNS)
    selections = _filter_paired_selections(selections)
    sites = materialize(sites)
    member_sites = members(selections, sites)
    metrics = compute_key_metrics(
        selections, member_sites, sites, read_input(spark, data_dir, "stat_files")
    )
    return compare_key_figures(get_comparison_pairs(selections), metrics, member_sites)


def compare_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of selections by sector, country, operator, region and year."""
    selections, sites = load_selections(spark, data_dir, TIMELINE_COLUMNS)
    selections = _filter_paired_selections(selections)
    return paired_bars(selections, members(selections, materialize(sites)))


def _filter_paired_selections(selections: DataFrame) -> DataFrame:
    """Keep only the selections that belong to at least one comparison pair."""
    paired_ids = get_comparison_pairs(selections).select(
        explode(array(*_PAIR_KEY)).alias("selection_id")
    )
    return materialize(
        selections.join(paired_ids.distinct(), "selection_id", "left_semi")
    )


def _join_pair_sides(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each selection's rows to every pair and ``side`` in which the selection appears."""
    pair_sides = pairs.selectExpr(
        *_PAIR_KEY,
        "stack(2, 'a', a_selection_id, 'b', b_selection_id) AS (side, selection_id)",
    )
    return lookup_join(df, pair_sides, ["selection_id"])
