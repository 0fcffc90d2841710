"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

from fluebook.functions.columns import ColumnOrName


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div_duration(microseconds: Column, duration: timedelta) -> Column:
    """Divide a number of microseconds by a duration, rounding towards negative infinity."""
    divisor = lit(to_microseconds(duration))
    return call_function("div", microseconds - pmod(microseconds, divisor), divisor)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div_duration(unix_micros(timestamp), timedelta(days=1)).cast("int")
    )
