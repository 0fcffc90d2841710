"""Per-site time series: yearly status and rank, cumulative allowance balance and emissions trend."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct

from fluebook.functions.columns import evaluate_once
from fluebook.functions.labels import status
from fluebook.functions.numbers import percent, sorted_median
from fluebook.operators.ranking import with_row_number
from fluebook.plans.sites.figures import order_by_tonnes_desc
from fluebook.plans.sites.profile import load_sites, unpivot_years
from fluebook.scheme import TRAJECTORY_YEARS, YEAR
from fluebook.sources.commits import atomic_publish
from fluebook.sources.tables import write_parquet


def yearly_standings(sites: DataFrame) -> DataFrame:
    """Return one row per site and year, with the site's emissions, status and rank in that year.

    A revocation with an unparseable year, or dated after the current year, takes effect in the current year.
    """
    is_closed_by_year = F.expr(f"closed AND least(revoked_year, {YEAR}) <= year")
    site_years = (
        sites.select("*", unpivot_years(TRAJECTORY_YEARS, "tonnes"))
        .withColumn(
            "status",
            status(is_closed_by_year, "tonnes", col("first_year") <= col("year")),
        )
        .select("installation_id", "year", "tonnes", "status")
    )
    previous_rank = lag("rank").over(
        Window.partitionBy("installation_id").orderBy("year")
    )
    return (
        with_row_number(site_years, order_by_tonnes_desc("tonnes"), "rank", by=["year"])
        .withColumn("rank", F.expr("if(tonnes > 0, rank, null)"))
        .withColumn("places_gained", previous_rank - col("rank"))
    )


def compute_running_balances(sites: DataFrame) -> DataFrame:
    """Compute each site's cumulative allocation minus emissions: final balance, peak and first deficit year."""
    years = TRAJECTORY_YEARS
    amounts = sites.selectExpr(
        "installation_id",
        *[f"coalesce(allocation_{year}, 0) AS got_{year}" for year in years],
        *[f"greatest(tonnes_{year}, 0) AS used_{year}" for year in years],
    )
    running_sum_exprs = [
        " + ".join(f"(got_{y} - used_{y})" for y in years if y <= year)
        for year in years
    ]
    balances = amounts.selectExpr(
        "installation_id",
        " + ".join(f"got_{year}" for year in years) + " AS allocated_t",
        " + ".join(f"used_{year}" for year in years) + " AS emitted_t",
        " + ".join(
            f"int(used_{year} > 0 AND got_{year} > used_{year})" for year in years
        )
        + " AS surplus_years",
        f"array({', '.join(running_sum_exprs)}) AS running",
    )
    deficit_cases = " ".join(
        f"WHEN running[{index}] < 0 THEN {year}" for index, year in enumerate(years)
    )
    return balances.filter("allocated_t > 0 OR emitted_t > 0").selectExpr(
        "installation_id",
        "allocated_t",
        "emitted_t",
        "allocated_t - emitted_t AS balance_t",
        "array_max(running) AS peak_t",
        f"int({years[0] - 1} + array_position(running, array_max(running))) AS peak_year",
        f"CASE {deficit_cases} END AS first_deficit_year",
        "surplus_years",
    )


def compute_theil_sen_trends(sites: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute each site's Theil-Sen slope: the median slope over all pairs of years with positive emissions."""
    years = TRAJECTORY_YEARS
    emitters = sites.selectExpr(
        "installation_id",
        " + ".join(f"if(tonnes_{year} > 0, 1, 0)" for year in years) + " AS n_years",
        *[f"if(tonnes_{year} > 0, tonnes_{year}, null) AS t{year}" for year in years],
    ).filter(f"n_years >= {min_years}")

    def sort_non_null(value_exprs: list[str], count_expr: str) -> Column:
        # Replace nulls with infinity so that the array sorts as primitive doubles, then slice them off the end.
        coalesced = ", ".join(
            f"coalesce({expr}, double('inf'))" for expr in value_exprs
        )
        return F.expr(f"slice(sort_array(array({coalesced})), 1, {count_expr})")

    slope_exprs = [
        f"(t{end} - t{start}) / {end - start}" for start, end in combinations(years, 2)
    ]
    sorted_arrays = struct(
        sort_non_null([f"t{year}" for year in years], "n_years").alias("tonnes"),
        sort_non_null(slope_exprs, "int(n_years * (n_years - 1) / 2)").alias("slopes"),
    )
    medians = emitters.withColumn("lists", evaluate_once(sorted_arrays)).select(
        "installation_id",
        "n_years",
        sorted_median("lists.tonnes").alias("median_t"),
        sorted_median("lists.slopes").alias("slope_t_per_year"),
    )
    return medians.withColumn("slope_pct", percent("slope_t_per_year", "median_t"))


def site_year_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every site's yearly status, emissions and rank, partitioned by year to support a year selector."""
    standings = yearly_standings(load_sites(spark, data_dir))
    with atomic_publish(spark, out_dir) as folder:
        return write_parquet(standings, f"{folder}/site_years", partition_by=["year"])


def allowance_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's cumulative surplus or shortfall of free allowances."""
    return compute_running_balances(load_sites(spark, data_dir, TRAJECTORY_YEARS))


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's yearly emissions trend with a method that is robust to outliers."""
    return compute_theil_sen_trends(load_sites(spark, data_dir, TRAJECTORY_YEARS))
