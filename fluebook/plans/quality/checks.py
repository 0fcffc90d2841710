"""Data quality checks. Each produces a row ``(check_name, blocking, checked, violations, passed)``."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from fluebook.errors import CheckFailed

log = logging.getLogger(__name__)

STRICT_SETTING = "spark.fluebook.raiseOnFailedCheck"


def count_duplicate_keys(key: str) -> Column:
    """Return the row count minus the distinct key count, so null keys also count as violations."""
    return count("*") - count_distinct(key)


def count_negative_rows(*columns: str) -> Column:
    """Count the rows in which any of the given columns is negative."""
    return expr(f"count_if({' OR '.join(f'{column} < 0' for column in columns)})")


def run_checks(rows: DataFrame, blocking: bool = True, **checks: Column) -> DataFrame:
    """Evaluate named aggregates that count violations in a single pass over ``rows``."""
    counts = rows.agg(
        count("*").alias("checked"),
        *[check.alias(name) for name, check in checks.items()],
    )
    return _to_check_results(counts, blocking)


def run_site_checks(sites: DataFrame, *tonnes_cols: str) -> DataFrame:
    """Check that installation IDs are unique and the given emissions columns are non-negative."""
    return run_checks(
        sites,
        unique_id=count_duplicate_keys("installation_id"),
        non_negative=count_negative_rows(*tonnes_cols),
    )


def check_row_count_parity(
    name: str, source: DataFrame, derived: DataFrame
) -> DataFrame:
    """Check that a derived table has the same row count as its source."""
    combined = source.selectExpr("1 AS side").union(derived.selectExpr("-1 AS side"))
    return _to_check_results(
        combined.selectExpr(
            "count_if(side = 1) AS checked", f"abs(sum(side)) AS {name}"
        ),
        blocking=True,
    )


def enforce_checks(results: DataFrame) -> None:
    """Raise :class:`CheckFailed` if any blocking check has violations, listing each one that failed."""
    failed_checks = results.filter("blocking AND NOT passed").collect()
    if failed_checks:
        raise CheckFailed(
            ", ".join(
                f"{row.check_name} has {row.violations} violations"
                for row in failed_checks
            )
        )


@contextmanager
def reporting_failure(spark: SparkSession) -> Iterator[None]:
    """Log and suppress :class:`CheckFailed`, so that a job can still return its rows for inspection.

    Unattended runs set :data:`STRICT_SETTING` to re-raise the error instead.
    """
    try:
        yield
    except CheckFailed as exc:
        if spark.conf.get(STRICT_SETTING, "false").lower() == "true":
            raise
        log.error("Nothing was published: %s", exc)


def _to_check_results(counts: DataFrame, blocking: bool) -> DataFrame:
    return (
        counts.unpivot("checked", None, "check_name", "violations")
        .fillna(0)
        .selectExpr(
            "check_name",
            f"{blocking} AS blocking",
            "checked",
            "violations",
            "violations = 0 AS passed",
        )
    )
