"""Compare free allocation with emissions, both currently and under the statutory phase-out schedule."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, when

from fluebook.functions.numbers import percent
from fluebook.plans.reports.breakdown import ReportSpec
from fluebook.plans.sites.figures import IS_EMITTER, total, total_mt
from fluebook.plans.sites.profile import ALLOCATION, TONNES, load_sites
from fluebook.scheme import PHASEOUT_FACTORS, PHASEOUT_SECTORS, YEAR


def allocation_totals() -> ReportSpec:
    """Define a single-row report of allocated megatonnes and counts of sites with an allocation and with a surplus."""
    metrics = {
        "alloc_mt": total_mt(ALLOCATION),
        "installations_with_allocation": count(ALLOCATION),
        "installations_surplus": f"count_if({IS_EMITTER} AND {ALLOCATION} > {TONNES})",
    }
    return ReportSpec(metrics)


def sector_allocations() -> ReportSpec:
    """Define a report of allocated and emitted megatonnes per sector, sorted by emissions descending."""
    metrics = {"alloc_mt": total_mt(ALLOCATION), "em_mt": total_mt(TONNES)}
    return ReportSpec(metrics, "sector", lambda df: df.orderBy(desc("em_mt"), "sector"))


def project_allocation(
    sites: DataFrame,
    group_cols: Sequence[str],
    covered: Sequence[str] = PHASEOUT_SECTORS,
    factors: Mapping[int, float] = PHASEOUT_FACTORS,
) -> DataFrame:
    """Project the remaining free allocation per group, sector and phase-out year.

    Factors apply to the current allocation of the ``covered`` sectors and do not compound.
    ``coverage_pct`` assumes constant emissions.
    """
    allocated_col = f"allocated_{YEAR}_t"
    group_totals = sites.groupBy(*group_cols, "sector").agg(
        total(ALLOCATION).alias(allocated_col), total(TONNES).alias(TONNES)
    )
    schedule_sql = ", ".join(f"{year}, {factor}D" for year, factor in factors.items())
    is_covered = col("sector").isin(*covered)
    return (
        group_totals.selectExpr("*", f"explode(map({schedule_sql})) AS (year, factor)")
        .withColumns(
            {
                "covered": is_covered,
                "factor": when(is_covered, col("factor")).otherwise(1.0),
            }
        )
        .select(
            *group_cols, "sector", "year", "covered", "factor", allocated_col, TONNES
        )
        .withColumn("projected_t", col(allocated_col) * col("factor"))
        .withColumn("coverage_pct", percent("projected_t", TONNES))
    )


def allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the free allocation and count the emitters whose allocation exceeds their emissions."""
    return allocation_totals().of(load_sites(spark, data_dir, [YEAR]))


def allocation_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's free allocation with its emissions."""
    return sector_allocations().of(load_sites(spark, data_dir, [YEAR]))


def phaseout_projection(
    spark: SparkSession, data_dir: str, covered: Sequence[str] = PHASEOUT_SECTORS
) -> DataFrame:
    """Project free allocation per country and sector to the end of the phase-out."""
    return project_allocation(load_sites(spark, data_dir, [YEAR]), ["country"], covered)
