"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given a Column or a column name, both of which Spark's built-in functions accept."""
    return col(value) if isinstance(value, str) else value


def parse_exprs(*exprs: str) -> list[Column]:
    """Parse SQL expressions for ``agg`` and other methods that accept only columns."""
    return [F.expr(expr) for expr in exprs]


def aliased_columns(definitions: Mapping[str, Column | str]) -> list[Column]:
    """Build aliased columns from a mapping of names to columns or SQL expressions."""
    return [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in definitions.items()
    ]


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every downstream filter that references it."""
    return explode(array(value))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two values differ, using null-safe comparison."""
    return ~as_column(left).eqNullSafe(as_column(right))
