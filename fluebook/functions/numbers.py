"""Column expressions for parsing, scaling and rounding numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright, try_divide, when
from pyspark.sql.types import DataType

from fluebook.functions.columns import ColumnOrName, as_column
from fluebook.scheme import NOT_REPORTED

TONNES_PER_MT = 1e6

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def null_if_unreported(amount: ColumnOrName) -> Column:
    """Replace the registry's "not reported" sentinel with null. Zero and other negative values are preserved."""
    amount = as_column(amount)
    return when(amount != NOT_REPORTED, amount)


def positive_or_null(amount: ColumnOrName) -> Column:
    """Return the amount if it is positive, otherwise null."""
    amount = as_column(amount)
    return when(amount > 0, amount)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite: false for infinities and NaN, null for null input."""
    return F.abs(value) < math.inf


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN`` or ``1.5d``."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Parse an optionally signed integer, or return null if it is malformed or overflows ``data_type``."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def round_half_away_from_zero(value: ColumnOrName, places: int) -> Column:
    """Round the binary floating-point value, with ties going away from zero.

    Spark's built-in ``round`` uses the decimal representation and rounds 1.005 to 1.01, although the stored
    double is below the midpoint. Scaling first keeps published figures consistent across engines.
    """
    scale = 10.0**places
    return F.round(as_column(value) * scale) / scale


def to_megatonnes(tonnes: ColumnOrName, places: int) -> Column:
    """Convert tonnes to megatonnes, rounded to ``places`` decimal places."""
    return round_half_away_from_zero(as_column(tonnes) / TONNES_PER_MT, places)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is null or zero."""
    return try_divide(as_column(part) * 100.0, total)


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is null or zero."""
    return percent(as_column(new) - as_column(old), old)


def percent_change_if_positive(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change if both amounts are positive, otherwise null. A drop to zero counts as an exit."""
    new, old = as_column(new), as_column(old)
    return when((new > 0) & (old > 0), percent_change(new, old))


def sorted_median(values: ColumnOrName) -> Column:
    """Return the median of a sorted, null-free array as a double, or null if the array is empty."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this propagates nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
