"""Read-only data quality audits of the register and its yearly reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, trim, when

from fluebook.functions.columns import parse_exprs, aliased_columns
from fluebook.functions.labels import build_installation_id, extract_year
from fluebook.functions.numbers import to_megatonnes
from fluebook.operators.joins import splittable_join
from fluebook.plans.sites.figures import filter_emitters
from fluebook.plans.sites.profile import (
    TONNES,
    clean_reports,
    build_histories,
    load_sites,
)
from fluebook.scheme import NOT_REPORTED, YEAR
from fluebook.sources.inputs import read_snapshot
from fluebook.sources.schemas import INSTALLATION_KEY

_VALUE_KIND_CONDITIONS = {
    "n_positive": "verified_emissions > 0",
    "n_zero": "verified_emissions = 0",
    "n_not_reported": f"verified_emissions = {NOT_REPORTED}",
    "n_negative": f"verified_emissions < {NOT_REPORTED}",
    "n_null": "verified_emissions IS NULL",
}


def audit_yearly_reports(register: DataFrame, yearly_reports: DataFrame) -> DataFrame:
    """Count rows by value category, plus duplicate, conflicting and orphaned reports, per registry and year."""
    category_aggs = {
        name: f"count_if({condition})"
        for name, condition in _VALUE_KIND_CONDITIONS.items()
    }
    category_counts = yearly_reports.groupBy("registry_code", "period_year").agg(
        *aliased_columns({"n_rows": "count(*)", **category_aggs})
    )

    registered_keys = (
        register.select(INSTALLATION_KEY).distinct().withColumn("known", lit(True))
    )
    issue_aggs = {
        "n_surplus": "sum(n - 1)",
        "n_conflicting": "count_if(low < high)",
        "n_orphans": "sum(if(known, 0, n))",
    }
    issue_counts = (
        build_histories(
            yearly_reports, n="count(*)", low="min(tonnes)", high="max(tonnes)"
        )
        .join(registered_keys, INSTALLATION_KEY, "left")
        .select("registry_code", "known", inline("history"))
        .filter("n > 0")
        .groupBy("registry_code", col("year").cast("int").alias("period_year"))
        .agg(*aliased_columns(issue_aggs))
    )
    return category_counts.join(issue_counts, ["registry_code", "period_year"])


def audit_register(register: DataFrame, yearly_reports: DataFrame) -> DataFrame:
    """Return one row per installation and inconsistency, either within its record or against its reports."""
    report_stats = (
        clean_reports(yearly_reports)
        .groupBy(INSTALLATION_KEY)
        .agg(
            *parse_exprs(
                "count(*) AS n_reports",
                "min(year) FILTER (WHERE tonnes > 0) AS first_year",
                "max(year) FILTER (WHERE tonnes > 0) AS last_year",
            )
        )
    )
    declared_year_str = trim("year_of_first_emissions")
    installations = splittable_join(
        register, report_stats, INSTALLATION_KEY, "left"
    ).withColumns(
        {
            "expected_id": build_installation_id(*INSTALLATION_KEY),
            "revoked_year": extract_year("permit_revocation_date"),
            "declared_year": when(
                declared_year_str.rlike(r"\A[0-9]{4}(\.0)?\z"),
                extract_year(declared_year_str),
            ),
        }
    )
    issues_sql = """stack(5,
        'id_mismatch', installation_id != expected_id, null,
        'no_yearly_rows', n_reports IS NULL, null,
        'unreadable_revocation', permit_revocation_date IS NOT NULL AND revoked_year IS NULL, null,
        'emits_after_revocation', last_year > revoked_year, last_year,
        'first_year_differs', first_year != declared_year, first_year
    ) AS (issue, applies, found_year)"""
    return (
        installations.selectExpr("installation_id", issues_sql)
        .filter("applies")
        .drop("applies")
    )


def count_rounded_to_zero(
    sites: DataFrame, decimal_places: Sequence[int] = range(7)
) -> DataFrame:
    """Count the emitters per sector whose megatonnes round to zero at each of ``decimal_places``.

    Consumers that classify sites from rounded values would mistake these for non-emitters.
    """
    rounded_cols = aliased_columns(
        {str(n): to_megatonnes(TONNES, n) for n in decimal_places}
    )
    metrics = {
        "n_emitting": "count(*)",
        "n_erased": "count_if(shown = 0)",
        "erased_t": f"sum(if(shown = 0, {TONNES}, 0))",
    }
    unpivoted = filter_emitters(sites).unpivot(
        ["sector", TONNES], rounded_cols, "places", "shown"
    )
    return unpivoted.groupBy("sector", col("places").cast("int").alias("places")).agg(
        *aliased_columns(metrics)
    )


def yearly_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw yearly reports for unreported values, negatives, duplicates, conflicts and orphans."""
    return audit_yearly_reports(*read_snapshot(spark, data_dir))


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List register records that are internally inconsistent or conflict with their yearly reports."""
    return audit_register(*read_snapshot(spark, data_dir))


def rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the small emitters in each sector whose emissions would round to zero at lower precision."""
    return count_rounded_to_zero(load_sites(spark, data_dir, [YEAR]))
