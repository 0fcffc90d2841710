"""Approximate distinct operator counts from HyperLogLog sketches, which, unlike counts, merge into any rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from fluebook.functions.columns import parse_exprs, aliased_columns
from fluebook.plans.history.sector_years import ALL_LABELS, ALL_YEARS
from fluebook.plans.sites.profile import load_sites, unpivot_years
from fluebook.scheme import TRAJECTORY_YEARS
from fluebook.sources.commits import atomic_publish
from fluebook.sources.tables import write_parquet

# A sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def operator_sketches(sites: DataFrame) -> DataFrame:
    """Count the emitting sites with a known operator and sketch those operators, per country and year."""
    agg_exprs = {
        "n_site_years": "count(*)",
        "sketch": f"hll_sketch_agg(holder, {SKETCH_BITS})",
    }
    yearly_exprs = {
        f"{name}_{year}": f"{sql} FILTER (WHERE tonnes_{year} > 0)"
        for name, sql in agg_exprs.items()
        for year in TRAJECTORY_YEARS
    }
    # Hash the names first, because HLL sketches ignore empty strings.
    sites_with_operator = sites.filter("account_holder IS NOT NULL").withColumn(
        "holder", xxhash64("account_holder")
    )
    country_sketches = sites_with_operator.groupBy("country").agg(
        *aliased_columns(yearly_exprs)
    )
    return country_sketches.select(
        "country", unpivot_years(TRAJECTORY_YEARS, *agg_exprs)
    ).filter("n_site_years > 0")


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into distinct count estimates per country and year, per country, per year and overall."""
    agg_exprs = parse_exprs(
        "sum(n_site_years) AS n_site_years",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS n_operators",
    )
    return (
        sketches.cube("country", "year")
        .agg(*agg_exprs)
        .fillna({"country": ALL_LABELS, "year": ALL_YEARS})
    )


def approx_operator_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch of the emitting operators per country and year, and estimate all rollups from the sketches."""
    sketches = operator_sketches(load_sites(spark, data_dir, TRAJECTORY_YEARS))
    with atomic_publish(spark, out_dir) as publish_dir:
        return roll_up_sketches(
            write_parquet(sketches, f"{publish_dir}/operator_sketches")
        )
