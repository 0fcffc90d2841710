"""Per-selection results: map extent, key metrics, breakdowns, top emitters and timeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from fluebook.functions.columns import parse_exprs, aliased_columns
from fluebook.functions.numbers import percent
from fluebook.operators.joins import union_by_name
from fluebook.operators.lineage import materialize
from fluebook.operators.ranking import with_row_number
from fluebook.plans.regions.intensity import (
    INVENTORY_SHARE_SQL,
    INVENTORY_TONNES,
    PER_CAPITA_SQL,
    PER_GDP_SQL,
)
from fluebook.plans.regions.statistics import (
    parse_national_inventory,
    parse_regional_statistics,
)
from fluebook.plans.reports.allocation import project_allocation
from fluebook.plans.selections.members import load_selections, members
from fluebook.plans.sites.figures import (
    MIN_DISPLAY_TONNES,
    filter_emitters,
    order_by_tonnes_desc,
    like_for_like_change,
    total,
)
from fluebook.plans.sites.profile import ALLOCATION, TONNES, unpivot_years
from fluebook.scheme import ALLOCATION_YEARS, PHASEOUT_SECTORS, TRAJECTORY_YEARS, YEAR
from fluebook.sources.inputs import read_input

# Maps each bar chart dimension to the site column it groups by.
DIMENSIONS = {
    "sector": "sector",
    "country": "country",
    "operator": "account_holder",
    "region": "nuts2",
}

KEY_METRIC_COLUMNS = (ALLOCATION, INVENTORY_TONNES, "baseline", "change")
TIMELINE_COLUMNS = (
    *[f"tonnes_{y}" for y in TRAJECTORY_YEARS],
    *[f"allocation_{y}" for y in ALLOCATION_YEARS],
)


def compute_selection_extents(
    selections: DataFrame,
    member_sites: DataFrame,
    min_display_tonnes: int = MIN_DISPLAY_TONNES,
) -> DataFrame:
    """Compute each selection's site count, number of sites large enough to display, and bounding box of all its sites."""
    bounds = [
        f"{agg}({axis}) AS {axis}_{agg}"
        for axis in ("lon", "lat")
        for agg in ("min", "max")
    ]
    agg_exprs = parse_exprs(
        "count(*) AS n_sites",
        f"count_if({TONNES} >= {min_display_tonnes}) AS n_drawn",
        *bounds,
    )
    return _aggregate_per_selection(
        selections.select("selection_id"), member_sites, agg_exprs
    ).fillna(0, ["n_sites", "n_drawn"])


def compute_key_metrics(
    selections: DataFrame,
    member_sites: DataFrame,
    sites: DataFrame,
    stat_files: DataFrame,
) -> DataFrame:
    """Compute each selection's key metrics. ``sites`` must hold all sites, to compute the share of the scheme total.

    Per-capita and per-GDP metrics require a selection of exactly one region, and the share of
    the national inventory requires exactly one country.
    """
    additive_metrics = {
        "n_sites": count("*"),
        "n_closed": expr("count_if(status = 'closed')"),
        TONNES: F.sum(TONNES),
        "allocated_t": F.sum(ALLOCATION),
        INVENTORY_TONNES: F.sum(INVENTORY_TONNES),
    }
    geo_keys = selections.selectExpr(
        "selection_id",
        "if(size(regions) = 1, regions[0], null) AS nuts2",
        "if(size(countries) = 1, countries[0], null) AS country",
    )
    return (
        _aggregate_per_selection(
            geo_keys,
            member_sites,
            aliased_columns({**additive_metrics, "chg_pct": like_for_like_change()}),
        )
        .fillna(0, list(additive_metrics))
        .join(parse_regional_statistics(stat_files), "nuts2", "left")
        .join(parse_national_inventory(stat_files), "country", "left")
        .select(
            *("selection_id", "n_sites", "n_closed", TONNES, "allocated_t"),
            percent(TONNES, sites.select(F.sum(TONNES)).scalar()).alias("share_pct"),
            percent("allocated_t", TONNES).alias("coverage_pct"),
            *parse_exprs(
                "chg_pct",
                PER_CAPITA_SQL,
                PER_GDP_SQL,
                f"{INVENTORY_SHARE_SQL} AS national_share_pct",
            ),
        )
    )


def aggregate_by_dimension(member_sites: DataFrame) -> DataFrame:
    """Count sites and sum tonnes per selection, dimension and label. Null labels become empty strings."""
    labels = {
        dimension: f"coalesce({column}, '')" for dimension, column in DIMENSIONS.items()
    }
    return (
        member_sites.unpivot(
            ["selection_id", TONNES], aliased_columns(labels), "dimension", "label"
        )
        .groupBy("selection_id", "dimension", "label")
        .agg(count("*").alias("n_sites"), total(TONNES).alias(TONNES))
    )


def compute_breakdowns(member_sites: DataFrame) -> DataFrame:
    """Return the :func:`aggregate_by_dimension` rows with their share of the selection and rank within the dimension."""
    partition_keys = ["selection_id", "dimension"]
    sort_keys = [desc(TONNES), "label"]
    ranked = with_row_number(
        aggregate_by_dimension(member_sites),
        sort_keys,
        "place",
        by=partition_keys,
        totals={"whole": col(TONNES)},
    )
    return ranked.select(
        *partition_keys,
        "label",
        "n_sites",
        TONNES,
        percent(TONNES, "whole").alias("share_pct"),
        "place",
    )


def get_top_members(member_sites: DataFrame, k: int = 20) -> DataFrame:
    """Return each selection's top ``k`` emitters with their individual and cumulative shares of its emissions.

    Spark applies the top-``k`` limit in each task before the shuffle. ``member_sites`` is scanned twice.
    """
    emitters = filter_emitters(member_sites)
    rank_window = Window.partitionBy("selection_id").orderBy(*order_by_tonnes_desc())
    top_sites = emitters.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {k}"
    )
    selection_totals = emitters.groupBy("selection_id").agg(
        F.sum(TONNES).alias("whole")
    )
    return (
        top_sites.withColumn("so_far", F.sum(TONNES).over(rank_window))
        .join(selection_totals, "selection_id")
        .select(
            *parse_exprs(
                "selection_id",
                "place",
                "installation_id",
                "installation_name AS name",
                TONNES,
            ),
            percent(TONNES, "whole").alias("share_pct"),
            percent("so_far", "whole").alias("cumulative_pct"),
        )
    )


def compute_timelines(selections: DataFrame, member_sites: DataFrame) -> DataFrame:
    """Compute each selection's yearly emissions and compare them with its allocation, where published."""
    metrics = {
        **{f"emitted_t_{year}": f"sum(tonnes_{year})" for year in TRAJECTORY_YEARS},
        **{
            f"n_emitting_{year}": f"count_if(tonnes_{year} > 0)"
            for year in TRAJECTORY_YEARS
        },
        **{
            f"allocated_t_{year}": f"sum(allocation_{year})"
            for year in ALLOCATION_YEARS
        },
    }
    unpublished_allocations = [
        f"bigint(null) AS allocated_t_{year}"
        for year in TRAJECTORY_YEARS
        if year not in ALLOCATION_YEARS
    ]
    return (
        _aggregate_per_selection(
            selections.select("selection_id"), member_sites, aliased_columns(metrics)
        )
        .fillna(0)
        .selectExpr("*", *unpublished_allocations)
        .select(
            "selection_id",
            unpivot_years(TRAJECTORY_YEARS, "emitted_t", "n_emitting", "allocated_t"),
        )
        .withColumn("balance_t", col("allocated_t") - col("emitted_t"))
        .withColumn("coverage_pct", percent("allocated_t", "emitted_t"))
    )


def project_selection_phaseout(
    selections: DataFrame,
    member_sites: DataFrame,
    covered_sectors: Sequence[str] = PHASEOUT_SECTORS,
) -> DataFrame:
    """Project each selection's free allocation (zero if it is empty) through the phase-out, against current emissions."""
    allocation_column = f"allocated_{YEAR}_t"
    agg_exprs = parse_exprs(
        f"sum({allocation_column}) AS {allocation_column}",
        f"sum(if(covered, {allocation_column}, 0)) AS covered_t",
        f"sum({TONNES}) AS {TONNES}",
        "sum(projected_t) AS projected_t",
    )
    padded_members = union_by_name([member_sites, selections.select("selection_id")])
    projections = (
        project_allocation(padded_members, ["selection_id"], covered_sectors)
        .groupBy("selection_id", "year")
        .agg(*agg_exprs)
    )
    return projections.withColumn("coverage_pct", percent("projected_t", TONNES))


def selection_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selection's bounding box and count the sites large enough to display when zoomed out."""
    selections, sites = load_selections(spark, data_dir, [])
    return compute_selection_extents(selections, members(selections, sites))


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selection's site count, emissions, share, change, allocation, closures and regional and national metrics."""
    selections, sites = load_selections(spark, data_dir, KEY_METRIC_COLUMNS)
    sites = materialize(sites)
    return compute_key_metrics(
        selections,
        members(selections, sites),
        sites,
        read_input(spark, data_dir, "stat_files"),
    )


def selection_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break every selection down by sector, country, operator and region."""
    return compute_breakdowns(members(*load_selections(spark, data_dir, [])))


def selection_largest_sites(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """List each selection's largest emitters and their shares of its emissions."""
    selections, sites = load_selections(spark, data_dir, ["installation_name"])
    return get_top_members(members(selections, materialize(filter_emitters(sites))), k)


def selection_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each selection's yearly emissions with its free allocation."""
    selections, sites = load_selections(spark, data_dir, TIMELINE_COLUMNS)
    return compute_timelines(selections, members(selections, sites))


def selection_phaseout(
    spark: SparkSession,
    data_dir: str,
    covered_sectors: Sequence[str] = PHASEOUT_SECTORS,
) -> DataFrame:
    """Project each selection's free allocation to the end of the phase-out."""
    selections, sites = load_selections(spark, data_dir, [ALLOCATION])
    return project_selection_phaseout(
        selections, members(selections, sites), covered_sectors
    )


def _aggregate_per_selection(
    selections: DataFrame, member_sites: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate member sites per selection. Empty selections are kept, with null aggregates."""
    return selections.join(
        member_sites.groupBy("selection_id").agg(*agg_exprs), "selection_id", "left"
    )
