"""Predict the sector of sites without an activity code from their name, industry code and size.

The model is naive Bayes, stored as a table so that the vocabulary is unbounded. Each feature's per-sector counts
are smoothed towards the class priors, so a rare token, such as a town in two site names, carries little weight.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    floor,
    inline,
    lit,
    ln,
    regexp_extract_all,
    struct,
    transform,
    trim,
    when,
)

from fluebook.functions.columns import parse_exprs
from fluebook.functions.text import folded
from fluebook.models.saving import publish_model
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize
from fluebook.plans.sites.profile import load_sites, trajectory
from fluebook.scheme import SECTORS, TRAJECTORY_YEARS

# One in this many labelled sites is held out of training for evaluation.
HOLDOUT_MODULUS = 5

# Pseudo-count for each feature kind. Industry codes get less smoothing, as even a rare one is informative.
SMOOTHING = {"word": 10.0, "industry": 0.5, "size": 10.0}

# A constant feature present on every site, whose weights encode the class priors.
_PRIOR_FEATURE_KIND = "site"

# Weights are stored as fixed-point integers, so that their sums do not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000


def extract_sector_features(sites: DataFrame) -> DataFrame:
    """Return each site's label (``known_sector``), ``held_out`` flag and features (``clues``)."""
    words = array_distinct(
        regexp_extract_all(coalesce("name", lit("")), lit(r"\p{L}{2,}"), 0)
    )
    scalar_features = {
        _PRIOR_FEATURE_KIND: lit(""),
        "industry": trim("nace"),
        "size": floor(ln(array_max(trajectory()))),
    }
    features = concat(
        array(
            *[
                struct(lit(kind).alias("kind"), concat_ws("", v).alias("clue"))
                for kind, v in scalar_features.items()
            ]
        ),
        transform(
            words, lambda word: struct(lit("word").alias("kind"), word.alias("clue"))
        ),
    )
    return sites.withColumn("name", folded("installation_name")).select(
        *parse_exprs(
            "installation_id",
            "if(activity_code IS NOT NULL, sector, null) AS known_sector",
            f"activity_code IS NOT NULL AND installation_identifier % {HOLDOUT_MODULUS} = 0 AS held_out",
        ),
        features.alias("clues"),
    )


def train_sector_model(site_features: DataFrame) -> DataFrame:
    """Compute per-sector ``weights`` for each feature (``kind``, ``clue``) of the labelled sites not held out."""
    training_set = site_features.filter("known_sector IS NOT NULL AND NOT held_out")
    sector_counts = [count_if(col("known_sector") == sector) for sector in SECTORS]
    class_sizes = training_set.agg(*sector_counts).first()
    priors = [(size + 1) / (sum(class_sizes) + len(SECTORS)) for size in class_sizes]

    pseudo_count = coalesce(
        *[when(col("kind") == kind, n_sites) for kind, n_sites in SMOOTHING.items()]
    )
    ratios = [
        when(col("kind") == _PRIOR_FEATURE_KIND, prior).otherwise(
            (count / prior + pseudo_count) / (F.count("*") + pseudo_count)
        )
        for count, prior in zip(sector_counts, priors, strict=True)
    ]
    weights = array(*[floor(ln(ratio) * _WEIGHT_SCALE) for ratio in ratios]).alias(
        "weights"
    )
    return materialize(
        training_set.select("known_sector", inline("clues"))
        .groupBy("kind", "clue")
        .agg(weights)
    )


def predict_sectors(site_features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each site's highest-scoring sector as ``predicted_sector``. Ties go to the first in ``SECTORS``."""
    site_columns = ["installation_id", "known_sector", "held_out"]
    with_weights = lookup_join(
        site_features.select(*site_columns, inline("clues")),
        model,
        ["kind", "clue"],
        "left",
    )
    scores = array(
        *parse_exprs(*[f"nvl(sum(weights[{i}]), 0)" for i in range(len(SECTORS))])
    )
    argmax = array_position(scores, array_max(scores)).cast("int")
    return with_weights.groupBy(site_columns).agg(
        element_at(lit(list(SECTORS)), argmax).alias("predicted_sector")
    )


def evaluate_on_holdout(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and per-sector recall on the holdout set."""
    counts = parse_exprs(
        "count(*) AS n", "count_if(predicted_sector = known_sector) AS n_right"
    )
    per_sector = predictions.filter("held_out").groupBy("known_sector").agg(*counts)
    return per_sector.selectExpr(
        "coalesce(sum(n), 0) AS n_held_out",
        "sum(n_right) / sum(n) AS accuracy",
        "avg(n_right / n) AS mean_recall",
        "map_from_entries(sort_array(collect_list(struct(known_sector, n_right / n)))) AS recall",
    )


def infer_sector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a sector for every site, using a model trained on sites that have an activity code."""
    site_features = materialize(
        extract_sector_features(load_sites(spark, data_dir, TRAJECTORY_YEARS))
    )
    model = train_sector_model(site_features)
    predictions = materialize(predict_sectors(site_features, model))
    publish_model(model, evaluate_on_holdout(predictions), out_dir)
    return predictions
