"""Test models for holdout accuracy, target leakage and handling of edge-case and empty input."""

import json
import math
from string import ascii_lowercase

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import expr, lit

from fluebook.models.closures import (
    closure_risk,
    score_closure_risk,
    train_closure_model,
)
from fluebook.models.forecast import (
    forecast_emissions,
    predict_next_year,
    train_forecast_model,
)
from fluebook.models.sectors import (
    extract_sector_features,
    infer_sector,
    predict_sectors,
    train_sector_model,
)
from fluebook.models.trajectories import trajectory_types
from fluebook.operators.lineage import materialize
from fluebook.plans.sites.profile import load_sites
from fluebook.scheme import SCHEME_YEARS, SECTORS
from fluebook.sources.commits import published
from fluebook.sql import load_sql
from tests.building import installation, report, write_inputs
from tests.comparing import collect_by_key, run_sql, read_output_text
from tests.odd_tables import make_edge_case_tables

ID = "installation_id"


@pytest.fixture(scope="module")
def sites(spark, medium_data):
    return materialize(load_sites(spark, medium_data, SCHEME_YEARS).repartition(5))


def saved(spark, out_dir, model_loader):
    published_dir = published(spark, str(out_dir))
    return model_loader.load(f"{published_dir}/model"), json.loads(
        read_output_text(f"{published_dir}/evaluation")
    )


def test_forecast_beats_naive_baseline_without_target_leakage(
    spark, medium_data, sites, tmp_path
):
    result_df = forecast_emissions(spark, medium_data, str(tmp_path))
    test_rows = [row for row in result_df.collect() if (row.actual_t or 0) > 0]
    error = np.mean(
        [abs(math.log(row.predicted_t / row.actual_t)) for row in test_rows]
    )
    assert len(test_rows) > 1000
    assert error < 0.95 * np.mean(
        [abs(math.log(row.tonnes_2024 / row.actual_t)) for row in test_rows]
    )

    saved_model, evaluation = saved(spark, tmp_path, LinearRegressionModel)
    assert evaluation["model_error"] == pytest.approx(error)
    masked_df = sites.withColumns(
        {"tonnes_2025": lit(1), "closed": lit(True), "revoked_year": lit(2000)}
    )
    for model in (saved_model, train_forecast_model(masked_df)):
        assert collect_by_key(
            predict_next_year(masked_df, model), ID, "predicted_t"
        ) == collect_by_key(result_df, ID, "predicted_t")


def test_closure_risk_ranks_revoked_sites_higher_without_temporal_leakage(
    spark, medium_data, sites, tmp_path
):
    result_df = closure_risk(spark, medium_data, str(tmp_path))
    rows = result_df.collect()
    revoked, survived = (
        np.array([row.risk for row in rows if row.revoked == label])
        for label in (True, False)
    )
    auc = np.mean((revoked[:, None] > survived) + (revoked[:, None] == survived) / 2)
    assert min(len(revoked), len(survived)) > 100
    assert auc > 0.72

    saved_model, evaluation = saved(spark, tmp_path, LogisticRegressionModel)
    assert evaluation["area_under_roc"] == pytest.approx(auc)
    future_columns = {f"tonnes_{year}": lit(1) for year in (2023, 2024, 2025)}
    masked_df = sites.withColumns(
        {
            **future_columns,
            "revoked_year": expr("if(revoked_year > 2022, 2099, revoked_year)"),
        }
    )
    for model in (saved_model, train_closure_model(masked_df)):
        assert collect_by_key(
            score_closure_risk(masked_df, model), ID, "risk"
        ) == collect_by_key(result_df, ID, "risk")


def test_sector_classifier_is_accurate_without_holdout_label_leakage(
    spark, medium_data, sites, tmp_path
):
    result_df = infer_sector(spark, medium_data, str(tmp_path))
    held_out = (
        result_df.where("held_out")
        .selectExpr("known_sector", "predicted_sector = known_sector")
        .collect()
    )
    accuracy = np.mean([is_correct for _, is_correct in held_out])
    assert len(held_out) > 500
    assert accuracy > 0.85
    assert (
        np.mean(
            [
                np.mean(
                    [is_correct for label, is_correct in held_out if label == sector]
                )
                for sector in SECTORS
            ]
        )
        > 0.7
    )

    saved_model, evaluation = saved(spark, tmp_path, spark.read)
    assert (evaluation["accuracy"], set(evaluation["recall"])) == (
        pytest.approx(accuracy),
        set(SECTORS),
    )
    masked_df = extract_sector_features(
        sites.withColumn(
            "sector", expr("if(installation_identifier % 5 = 0, 'Other', sector)")
        )
    )
    for model in (saved_model, train_sector_model(masked_df)):
        assert collect_by_key(
            predict_sectors(masked_df, model), ID, "predicted_sector"
        ) == collect_by_key(result_df, ID, "predicted_sector")


def test_six_clusters_explain_most_trajectory_variance(
    spark, medium_data, tmp_path, configure
):
    calendar = run_sql(load_sql("site_calendar"), medium_data).to_pandas()
    trajectories = (
        calendar[calendar.tonnes > 0]
        .pivot(index=ID, columns="year", values="tonnes")
        .dropna()
    )
    features = np.log(trajectories.div(trajectories.median(axis=1), axis=0)).clip(-1, 1)
    actual = (
        trajectory_types(spark, medium_data, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index(ID)
        .sort_index()
    )

    assert actual.median_t.to_dict() == trajectories.median(axis=1).to_dict()
    residuals = features - features.groupby(actual.type_id).transform("mean")
    assert np.allclose(actual.distance, np.linalg.norm(residuals, axis=1), atol=1e-9)
    assert (actual.distance**2).sum() < 0.45 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()
    clusters = pq.read_table(
        f"{published(spark, str(tmp_path))}/trajectory_types"
    ).to_pylist()
    assert {
        row["type_id"]: row["n_sites"] for row in clusters
    } == actual.type_id.value_counts().to_dict()
    assert len(clusters) == 6

    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        collect_by_key(trajectory_types(spark, medium_data), ID, "type_id")
        == actual.type_id.to_dict()
    )


_SINGLE_SITE_TABLES = {
    "installations": [installation("AA_5", activity_type_code=None)],
    "installation_years": [report("AA_5", year, 7) for year in range(2013, 2026)],
}

# Maps each job to (filter for the sites it must score, condition every score must satisfy).
_SCORING_CONDITIONS = {
    forecast_emissions: (
        "tonnes_2024 > 0",
        "predicted_t > 0 AND predicted_t < double('inf')",
    ),
    closure_risk: (
        "tonnes_2022 > 0 AND (NOT closed OR revoked_year > 2022)",
        "risk BETWEEN 0 AND 1",
    ),
    infer_sector: ("true", f"predicted_sector IN {SECTORS}"),
    trajectory_types: (
        " AND ".join(f"tonnes_{y} > 0" for y in range(2013, 2026)),
        "type_id BETWEEN 0 AND 5",
    ),
}


@pytest.mark.parametrize("job", _SCORING_CONDITIONS)
@pytest.mark.parametrize(
    "tables",
    [make_edge_case_tables(), _SINGLE_SITE_TABLES, {}],
    ids=["odd", "lone", "empty"],
)
def test_every_eligible_site_gets_a_valid_score(spark, tmp_path, job, tables):
    data_dir, (is_eligible, is_valid) = (
        write_inputs(tmp_path, **tables),
        _SCORING_CONDITIONS[job],
    )
    eligible_df = (
        load_sites(spark, data_dir).where(is_eligible).selectExpr(ID, "true AS usable")
    )
    scored_df = job(spark, data_dir).selectExpr(ID, f"{is_valid} AS usable")
    assert collect_by_key(scored_df, ID, "usable") == collect_by_key(
        eligible_df, ID, "usable"
    )


def test_sector_classifier_learns_rare_industry_code_among_many_frequent_tokens(
    spark, tmp_path
):
    frequent_tokens = " ".join(
        a + b + c for a in ascii_lowercase for b in ascii_lowercase for c in "xyz"
    )
    power_plants = [
        installation(
            f"AA_{n}", nace_actividad="35.11", installation_name=frequent_tokens
        )
        for n in range(60)
    ]
    paper_mills = [
        installation(f"BB_{n}", nace_actividad="17.12", activity_type_code="35")
        for n in (1, 2)
    ]
    unlabelled = installation("CC_1", nace_actividad="17.12", activity_type_code=None)
    result_df = infer_sector(
        spark,
        write_inputs(
            tmp_path / "in", installations=[*power_plants, *paper_mills, unlabelled]
        ),
        str(tmp_path),
    )
    assert collect_by_key(result_df, ID, "predicted_sector")["CC_1"] == "Pulp & paper"
    assert (
        saved(spark, tmp_path, spark.read)[0].where("kind = 'word'").count()
        == 26 * 26 * 3
    )
