"""Reports on sites that left the scheme. Only a revoked permit counts as a closure; many sites just stop reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from fluebook.functions.labels import first_match
from fluebook.plans.reports.breakdown import ReportSpec
from fluebook.plans.sites.figures import total_mt
from fluebook.plans.sites.profile import load_sites
from fluebook.scheme import FIRST_YEAR, TRAJECTORY_YEARS, YEAR

# A snapshot is taken in the year after the reporting year, so it also includes that later year's revocations.
REVOCATION_YEARS = range(FIRST_YEAR, YEAR + 2)
EXIT_YEARS = TRAJECTORY_YEARS[:-1]


def revocations_by_year(years: range = REVOCATION_YEARS) -> ReportSpec:
    """Build the spec for revocation counts and those sites' last reported megatonnes, per year with revocations."""
    metrics = {"n": "count(*)", "mt_last": total_mt("last_tonnes")}
    return ReportSpec(metrics, "revoked_year", lambda df: _filter_to_years(df, years))


def sites_by_last_emitting_year(years: range = EXIT_YEARS) -> ReportSpec:
    """Build the spec for site counts by last year with emissions."""
    return ReportSpec(
        {"n": "count(*)"}, "last_year", lambda df: _filter_to_years(df, years)
    )


def exit_reasons(years: range = EXIT_YEARS) -> ReportSpec:
    """Build the spec for yearly exit counts by reason: revoked permit, later opt-out or unexplained."""
    reason_conditions = {
        "revoked": col("closed"),
        "excluded_later": col("last_excluded_year") > col("last_year"),
        "unexplained": lit(True),
    }

    def fill_missing_years(cohorts: DataFrame) -> DataFrame:
        year_spine = cohorts.sparkSession.range(
            years.start, years.stop, numPartitions=1
        ).selectExpr("int(id) AS year")
        return (
            year_spine.join(_filter_to_years(cohorts, years), "year", "left")
            .fillna(0)
            .orderBy("year")
        )

    counts = {
        reason: count_if(first_match(reason_conditions) == reason)
        for reason in reason_conditions
    }
    return ReportSpec({"total": "count(*)", **counts}, "last_year", fill_missing_years)


def closures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permit revocations per year and sum those sites' last reported emissions."""
    return revocations_by_year().of(load_sites(spark, data_dir))


def last_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites by their last year with emissions, to show spikes in exits."""
    return sites_by_last_emitting_year().of(load_sites(spark, data_dir))


def exit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's exits into confirmed closures, opt-outs and unexplained cases."""
    return exit_reasons().of(load_sites(spark, data_dir))


def _filter_to_years(df: DataFrame, years: range) -> DataFrame:
    by_year = df.toDF("year", *df.columns[1:])
    return by_year.filter(col("year").between(years[0], years[-1])).orderBy("year")
