"""Predict whether an emitting site loses its permit within a few years. Emissions tend to decline beforehand."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fluebook.functions.columns import parse_exprs
from fluebook.models.features import (
    LAGS,
    SECTOR_FLAGS,
    clip_sql,
    feature_vector,
    build_lag_features,
    quantize_sql,
    build_training_set,
    get_required_years,
)
from fluebook.models.saving import publish_model
from fluebook.operators.lineage import materialize
from fluebook.plans.sites.profile import load_sites
from fluebook.scheme import TRAJECTORY_YEARS, YEAR

HORIZON_YEARS = 3

# The latest forecast origin whose outcome is fully observed.
ORIGIN_YEAR = YEAR - HORIZON_YEARS

RISK_DECIMALS = 5

_LAG_COLUMNS = [f"log_{lag}" for lag in LAGS]

# Log emissions, two- and three-year change, drop from the recent peak, and number of recent years without emissions.
_FEATURES = (
    quantize_sql("least(log_0, 16)", 2.0),
    quantize_sql(clip_sql("log_0 - log_2", 0.6), 0.3),
    quantize_sql(clip_sql("log_0 - log_3", 0.8), 0.2),
    quantize_sql(
        clip_sql(f"log_0 - greatest(log_0, {', '.join(_LAG_COLUMNS)})", 1.2), 0.2
    ),
    f"least({' + '.join(f'int({lag_col} IS NULL)' for lag_col in _LAG_COLUMNS)}, 2)",
    *SECTOR_FLAGS,
)


def train_closure_model(
    sites: DataFrame, origin: int = ORIGIN_YEAR
) -> LogisticRegressionModel:
    """Train on the earlier years whose forecast horizon is fully observed by the end of ``origin``.

    The features are quantized, so one aggregation reduces any number of site-years to fewer than 140,000
    weighted rows. The solver then iterates over them in a fixed order, which also makes training deterministic.
    """
    site_years = build_lag_features(
        sites, range(TRAJECTORY_YEARS[0], origin - HORIZON_YEARS + 1)
    )
    feature_cols = {
        f"feature_{index}": expr(sql) for index, sql in enumerate(_FEATURES)
    }
    at_risk = site_years.filter("(revoked_year <= origin) IS NOT TRUE").withColumns(
        {**feature_cols, "revoked": _is_revoked()}
    )
    counts = (
        at_risk.groupBy(*feature_cols, "revoked")
        .count()
        .repartition(1)
        .sortWithinPartitions(*feature_cols, "revoked")
    )
    training_df = build_training_set(
        materialize(counts),
        list(feature_cols),
        "revoked",
        neutral_labels=[0.0, 1.0],
        weight="count",
    )
    return LogisticRegression(
        weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=50
    ).fit(training_df.coalesce(1))


def score_closure_risk(
    sites: DataFrame, model: LogisticRegressionModel, origin: int = ORIGIN_YEAR
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``revoked`` label for each site with emissions and a permit in ``origin``."""
    at_risk = build_lag_features(sites, [origin]).filter(
        "NOT closed OR revoked_year > origin"
    )
    return model.transform(at_risk.select("*", feature_vector(_FEATURES))).select(
        "installation_id",
        _is_revoked().alias("revoked"),
        F.round(vector_to_array("probability")[1], RISK_DECIMALS).alias("risk"),
    )


def compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC, the probability that a revoked site scores higher than a surviving one.

    Scores are rounded, so there are few enough distinct values for an unpartitioned window.
    """
    counts_by_risk = scores.groupBy("risk").agg(
        *parse_exprs(
            "count_if(revoked) AS revoked", "count_if(NOT revoked) AS survived"
        )
    )
    negatives_below = (
        F.sum("survived").over(Window.orderBy("risk")) - col("survived") / 2
    )
    return counts_by_risk.withColumn("outscored", negatives_below).selectExpr(
        "sum(revoked) AS n_revoked",
        "sum(survived) AS n_survived",
        "try_divide(sum(revoked * outscored), double(sum(revoked)) * sum(survived)) AS area_under_roc",
    )


def closure_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the permit revocation model for emitting sites and backtest it on the last three years."""
    years = get_required_years(range(TRAJECTORY_YEARS[0], ORIGIN_YEAR + 1))
    columns = [
        "installation_id",
        "sector",
        "closed",
        "revoked_year",
        *[f"tonnes_{year}" for year in years],
    ]
    sites = materialize(load_sites(spark, data_dir, years).select(columns))
    model = train_closure_model(sites)
    scores = score_closure_risk(sites, model)
    publish_model(model, compute_roc_auc(scores), out_dir)
    return scores


def _is_revoked() -> Column:
    return expr(f"(revoked_year <= origin + {HORIZON_YEARS}) IS TRUE")
