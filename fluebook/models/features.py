"""Point-in-time site features, as of the end of a given year."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from fluebook.functions.columns import parse_exprs
from fluebook.scheme import SECTOR_CODES

LAGS = range(1, 5)

SECTOR_FLAGS = tuple(f"sector = '{sector}'" for sector in SECTOR_CODES)


def get_required_years(origins: Sequence[int]) -> range:
    """Return the years that :func:`build_lag_features` reads for the given origins."""
    return range(origins[0] - LAGS[-1], origins[-1] + 2)


def build_lag_features(sites: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Return one row of lagged log emissions per site and ``origin`` year with emissions.

    ``log_0`` is the log of the tonnes emitted in the origin year, ``log_1`` is the previous year's, and so on.
    ``log_next`` is the following year's. Each is null for a year without emissions.
    """
    years = get_required_years(origins)
    year_offsets = {"log_0": 0, **{f"log_{lag}": -lag for lag in LAGS}, "log_next": 1}
    return (
        sites.selectExpr(
            "*", f"array({', '.join(f'ln(tonnes_{year})' for year in years)}) AS logs"
        )
        .selectExpr("*", f"explode(sequence({origins[0]}, {origins[-1]})) AS origin")
        .selectExpr(
            "*",
            *[
                f"logs[origin - {years[0] - offset}] AS {name}"
                for name, offset in year_offsets.items()
            ],
        )
        .filter("log_0 IS NOT NULL")
    )


def clip_sql(expr: str, limit: float) -> str:
    """Return SQL that clips ``expr`` to ``[-limit, limit]`` to reduce the influence of outliers. Nulls become zero."""
    return f"greatest(least(coalesce({expr}, 0), {limit}D), -{limit}D)"


def quantize_sql(expr: str, step: float) -> str:
    """Return SQL that rounds ``expr`` to the nearest multiple of ``step``."""
    return f"(rint(({expr}) / {step}D) * {step}D)"


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into an MLlib ``features`` vector column."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({sql})' for sql in features)})")
    ).alias("features")


def build_training_set(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    neutral_labels: Sequence[float],
    weight: str = "1",
) -> DataFrame:
    """Select ``features``, ``label`` and ``weight``, and append an all-zero example for each neutral label.

    These synthetic examples act as a weak prior and allow a model to be fitted even if the registry has no history.
    """
    examples = df.select(
        feature_vector(features),
        *parse_exprs(f"double({label}) AS label", f"double({weight}) AS weight"),
    )
    zero_vector = feature_vector(["0"] * len(features))
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return examples.union(
        single_row_df.select(zero_vector, explode(lit(list(neutral_labels))), lit(1.0))
    )
