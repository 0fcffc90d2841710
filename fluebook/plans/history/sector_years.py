"""Yearly aggregates by sector and country. Only positive tonnes are included, with one value per site and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fluebook.functions.columns import parse_exprs, aliased_columns
from fluebook.functions.numbers import percent
from fluebook.plans.sites.profile import load_sites, unpivot_years
from fluebook.scheme import TRAJECTORY_YEARS

# Sentinel values for rolled-up dimensions.
ALL_LABELS, ALL_YEARS = "*", 0

_CHANGE_COMPONENTS = {
    "entered_t": "previous = 0",
    "closed_t": "current = 0 AND closed",
    "other_exit_t": "current = 0 AND NOT closed",
    "rose_t": "previous > 0 AND current > previous",
    "fell_t": "current > 0 AND current < previous",
}


def cube(sites: DataFrame) -> DataFrame:
    """Aggregate tonnes, allocation, emitters and exact distinct operators by country, sector and year, with all subtotals.

    Years stay in wide format until the final unpivot, so each site is expanded only four times, for the
    country and sector grouping sets, rather than once per year, grouping set and distinct count.
    """
    exprs_by_year = _site_cube_expressions()
    wide_exprs = {
        f"{name}_{year}": sql
        for year, exprs in exprs_by_year.items()
        for name, sql in exprs.items()
    }
    sum_exprs = aliased_columns({name: f"sum({name})" for name in wide_exprs})
    operator_counts = aliased_columns(
        {
            f"n_operators_{y}": f"count(account_holder) FILTER (WHERE n_sites_{y} > 0)"
            for y in exprs_by_year
        }
    )
    group_cols = ["country", "sector", "account_holder"]
    grouping_sets = [
        [*dimensions, "account_holder"]
        for dimensions in (["country", "sector"], ["country"], ["sector"], [])
    ]
    return (
        sites.select(*group_cols, *aliased_columns(wide_exprs))
        .groupingSets(grouping_sets, *group_cols)
        .agg(*sum_exprs)
        .groupBy("country", "sector")
        .agg(*sum_exprs, *operator_counts)
        .fillna(ALL_LABELS)
        .select(
            "country",
            "sector",
            unpivot_years(
                exprs_by_year, "tonnes", "allocated_t", "n_sites", "n_operators"
            ),
        )
        .filter("n_sites > 0")
    )


def compute_panel_trend(sites: DataFrame) -> DataFrame:
    """Compute the tonnes of sites that emitted in every year, per sector and year, with an index and a sector share."""
    years = TRAJECTORY_YEARS
    flagged_sites = sites.withColumn(
        "in_panel", expr(" AND ".join(f"tonnes_{year} > 0" for year in years))
    )
    agg_exprs = [
        "count_if(in_panel) AS n_sites",
        *[
            f"sum(tonnes_{year}) FILTER (WHERE in_panel) AS panel_{year}"
            for year in years
        ],
        *[f"sum(greatest(tonnes_{year}, 0)) AS all_{year}" for year in years],
    ]
    sector_totals = (
        flagged_sites.groupBy("sector")
        .agg(*parse_exprs(*agg_exprs))
        .filter("n_sites > 0")
    )
    return sector_totals.select(
        "*", unpivot_years(years, panel_t="panel_{year}", all_t="all_{year}")
    ).select(
        *("sector", "year", "n_sites", "panel_t"),
        percent("panel_t", f"panel_{years[0]}").alias(f"index_{years[0]}"),
        percent("panel_t", "all_t").alias("panel_share_pct"),
    )


def decompose_yearly_changes(sites: DataFrame) -> DataFrame:
    """Decompose each sector's year-over-year change into five additive components."""
    tonnes_exprs = {
        "previous": "greatest(tonnes_{previous}, 0)",
        "current": "greatest(tonnes_{year}, 0)",
    }
    year_pairs = sites.select(
        "sector", "closed", unpivot_years(TRAJECTORY_YEARS[1:], **tonnes_exprs)
    )
    component_exprs = {
        name: f"sum(if({condition}, current - previous, 0))"
        for name, condition in _CHANGE_COMPONENTS.items()
    }
    agg_exprs = {
        "previous_t": "sum(previous)",
        "current_t": "sum(current)",
        **component_exprs,
    }
    return year_pairs.groupBy("sector", "year").agg(*aliased_columns(agg_exprs))


def emissions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the metrics for every combination of country, sector and year."""
    return cube(load_sites(spark, data_dir, TRAJECTORY_YEARS))


def balanced_panel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend for sites that emitted in every year, removing the effect of entries and exits."""
    return compute_panel_trend(load_sites(spark, data_dir, TRAJECTORY_YEARS))


def change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's change into entries, closures, other exits, and increases and decreases at continuing sites."""
    return decompose_yearly_changes(load_sites(spark, data_dir, TRAJECTORY_YEARS))


def _site_cube_expressions() -> dict[int, dict[str, str]]:
    """Return SQL expressions for a site's contribution to the cube, per year and across all years."""
    exprs_by_year = {
        year: {
            "tonnes": f"greatest(tonnes_{year}, 0)",
            "allocated_t": f"if(tonnes_{year} > 0, coalesce(allocation_{year}, 0), 0)",
            "n_sites": f"if(tonnes_{year} > 0, 1, 0)",
        }
        for year in TRAJECTORY_YEARS
    }
    all_years_exprs = {
        "tonnes": " + ".join(exprs["tonnes"] for exprs in exprs_by_year.values()),
        "allocated_t": " + ".join(
            exprs["allocated_t"] for exprs in exprs_by_year.values()
        ),
        "n_sites": f"greatest({', '.join(exprs['n_sites'] for exprs in exprs_by_year.values())})",
    }
    return {**exprs_by_year, ALL_YEARS: all_years_exprs}
