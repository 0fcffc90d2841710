"""Forecast a site's emissions for next year, assuming that it is still emitting.

Reported emissions are the site's true level plus noise, so the best estimate lies between the latest report
and earlier ones. A linear regression in log space learns the weight of each lag and each sector's drift.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fluebook.functions.numbers import sorted_median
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
from fluebook.scheme import PREVIOUS_YEAR, TRAJECTORY_YEARS

# Log changes are clipped to this magnitude, so that least squares approximates the median change.
MAX_LOG_CHANGE = 0.3

# A report further than this from the recent median, in log space, is treated as a unit error.
LOG_OUTLIER_THRESHOLD = 3.0

# Sums of multiples of a power of two are exact, so the model does not depend on how rows are partitioned.
_QUANTIZATION_STEP = 2.0**-9


def _log_change_sql(log_column: str) -> str:
    return quantize_sql(
        clip_sql(f"{log_column} - level", MAX_LOG_CHANGE), _QUANTIZATION_STEP
    )


_FEATURES = (*[_log_change_sql(f"log_{lag}") for lag in LAGS], *SECTOR_FLAGS)


def train_forecast_model(
    sites: DataFrame, base_year: int = PREVIOUS_YEAR
) -> LinearRegressionModel:
    """Fit the model on every pair of consecutive years with emissions, up to ``base_year``."""
    lagged = _with_reference_level(
        build_lag_features(sites, range(TRAJECTORY_YEARS[0], base_year)).filter(
            "log_next IS NOT NULL"
        )
    )
    training_set = build_training_set(
        lagged, _FEATURES, _log_change_sql("log_next"), neutral_labels=[0.0]
    )
    return LinearRegression(solver="normal", regParam=1e-4).fit(training_set)


def predict_next_year(
    sites: DataFrame, model: LinearRegressionModel, base_year: int = PREVIOUS_YEAR
) -> DataFrame:
    """Return base-year tonnes and next year's actual and predicted tonnes for each site emitting in ``base_year``."""
    scored = model.transform(
        _with_reference_level(build_lag_features(sites, [base_year])).select(
            "*", feature_vector(_FEATURES)
        )
    )
    return scored.selectExpr(
        "installation_id",
        f"tonnes_{base_year}",
        f"tonnes_{base_year + 1} AS actual_t",
        "exp(level + prediction) AS predicted_t",
    )


def evaluate_forecasts(
    predictions: DataFrame, base_year: int = PREVIOUS_YEAR
) -> DataFrame:
    """Compute the mean absolute log error of the forecasts and of a naive baseline that repeats the base year."""
    return predictions.filter("actual_t > 0").selectExpr(
        "count(*) AS n_tested",
        "avg(abs(ln(predicted_t / actual_t))) AS model_error",
        f"avg(abs(ln(tonnes_{base_year} / actual_t))) AS repeat_error",
    )


def forecast_emissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a forecast model on each site's emissions history and evaluate it on the current year."""
    years = get_required_years(range(TRAJECTORY_YEARS[0], PREVIOUS_YEAR + 1))
    columns = ["installation_id", "sector", *[f"tonnes_{year}" for year in years]]
    sites = materialize(load_sites(spark, data_dir, years).select(columns))
    model = train_forecast_model(sites)
    predictions = predict_next_year(sites, model)
    publish_model(model, evaluate_forecasts(predictions), out_dir)
    return predictions


def _with_reference_level(df: DataFrame) -> DataFrame:
    recent_logs = expr(
        f"sort_array(array_compact(array(log_0, {', '.join(f'log_{lag}' for lag in LAGS)})))"
    )
    with_median = df.withColumn("recent", recent_logs).withColumn(
        "usual", sorted_median("recent")
    )
    return with_median.withColumn(
        "level", expr(f"if(abs(log_0 - usual) > {LOG_OUTLIER_THRESHOLD}, usual, log_0)")
    )
