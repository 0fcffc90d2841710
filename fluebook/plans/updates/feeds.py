"""Validation and deduplication rules for the two change feeds. Both may contain duplicate and out-of-order rows."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from fluebook.functions.labels import first_match
from fluebook.operators.ranking import latest_per_key
from fluebook.scheme import FIRST_YEAR, NOT_REPORTED, YEAR
from fluebook.sources.schemas import REPORT_KEY

UPDATE_ORDER = ["changed_at", "update_id"]
FILING_ORDER = ["filed_at", "filing_id"]

ACCEPTED = "accepted"

# A null ``removed`` or ``withdrawn`` flag is treated as false.
NOT_REMOVED = "removed IS NOT TRUE"
NOT_WITHDRAWN = "withdrawn IS NOT TRUE"


def filing_validation_status() -> Column:
    """Classify a filing as ``bad_year``, ``negative_amount`` or ``accepted``. Null and unreported amounts are valid."""
    rejection_rules = {
        "bad_year": expr(f"period_year NOT BETWEEN {FIRST_YEAR} AND {YEAR}"),
        "negative_amount": expr(
            f"least(verified_emissions, allocation) < {NOT_REPORTED}"
        ),
    }
    return first_match(rejection_rules, ACCEPTED)


def filter_valid_filings(filings: DataFrame) -> DataFrame:
    """Return the filings that pass validation."""
    return filings.filter(filing_validation_status() == ACCEPTED)


def get_latest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest valid filing for each report, which may be a withdrawal."""
    return latest_per_key(filter_valid_filings(filings), REPORT_KEY, FILING_ORDER)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each installation, which may be a removal."""
    return latest_per_key(updates, ["installation_id"], UPDATE_ORDER)


def split_into_batches(
    feed: DataFrame, timestamp_col: str, n_batches: int
) -> list[DataFrame]:
    """Split a stored feed into consecutive, equal-length time intervals that together cover every row."""
    event_time = col(timestamp_col)
    min_micros, max_micros = feed.select(
        unix_micros(F.min(event_time)), unix_micros(F.max(event_time))
    ).first()
    if min_micros is None:
        return [feed] * n_batches
    boundaries = [
        min_micros + (max_micros + 1 - min_micros) * index // n_batches
        for index in range(n_batches + 1)
    ]
    intervals = pairwise(timestamp_micros(lit(boundary)) for boundary in boundaries)
    return [
        feed.filter((event_time >= start) & (event_time < stop))
        for start, stop in intervals
    ]
