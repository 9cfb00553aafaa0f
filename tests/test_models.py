"""Tests that models match brute-force pandas references or meet accuracy thresholds on held-out readings."""

import json
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugehouse import crosscheck
from gaugehouse.functions.instants import to_timestamp_column
from gaugehouse.models import fault_risk, forecast, soft_sensor
from gaugehouse.models.evaluation import SCORES_FILE, SNAPSHOT_CUTOFF, area_under_roc
from gaugehouse.models.fault_patterns import discover_patterns
from gaugehouse.schemas import DEAD_LETTER, MEASURES, REGISTRY, SILVER
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from tests.support import (
    RunCase,
    assert_same_rows,
    at,
    make_event,
    create_df,
    make_dead_letter,
    parametrize_snapshots,
    query,
    make_silver_row,
    values,
)


def silver(data_dir: str) -> pd.DataFrame:
    """Load silver readings with an added ``hour`` column, treating non-finite values as missing."""
    readings_pdf = query(
        data_dir, "SELECT *, date_trunc('hour', timestamp) AS hour FROM sensor_clean"
    ).to_pandas()
    return readings_pdf.replace([np.inf, -np.inf], np.nan)


def clipped(data_dir: str):
    for sensor, temperatures in (
        silver(data_dir)
        .dropna(subset="temperature")
        .groupby("sensor_id")["temperature"]
    ):
        inliers, iterations = temperatures, 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        counts = {
            "kept": len(inliers),
            "removed": len(temperatures) - len(inliers),
            "rounds": iterations,
        }
        stddev = inliers.std() if len(inliers) > 1 else None
        yield {
            "sensor_id": sensor,
            **counts,
            "base_temperature": inliers.mean(),
            "spread": stddev,
        }


def biases(data_dir: str):
    valid_pdf = (
        silver(data_dir).dropna(subset=["humidity", "location"]).query("location != ''")
    )
    hourly_medians = valid_pdf.groupby(["location", "sensor_id", "hour"])[
        "humidity"
    ].median()
    hourly_medians = hourly_medians[
        hourly_medians.groupby(["location", "hour"]).transform("size") > 1
    ]
    bias = hourly_medians * 0
    for _ in range(10):
        location_mean = (
            (hourly_medians - bias).groupby(["location", "hour"]).transform("mean")
        )
        bias = (
            (hourly_medians - location_mean)
            .groupby(["location", "sensor_id"])
            .transform("mean")
        )
    for (location, sensor), sensor_bias in bias.groupby(["location", "sensor_id"]):
        yield {
            "location": location,
            "sensor_id": sensor,
            "hours": len(sensor_bias),
            "bias": sensor_bias.iloc[0],
        }


def unusual(data_dir: str):
    for sensor, sensor_pdf in (
        silver(data_dir).dropna(subset=list(MEASURES)).groupby("sensor_id")
    ):
        features = sensor_pdf[list(MEASURES)]
        if (
            len(sensor_pdf) < 30
            or (features.nunique() == 1).any()
            or np.linalg.det(features.corr()) < 1e-6
        ):
            continue
        deviations = (features - features.mean()).to_numpy()
        scores = (deviations @ np.linalg.inv(features.cov()) * deviations).sum(axis=1)
        for time, score in zip(sensor_pdf["timestamp"], scores, strict=True):
            if score > 18.47:
                yield {"sensor_id": sensor, "timestamp": time, "score": score}


def groups(data_dir: str):
    hourly_medians = silver(data_dir).pivot_table(
        "temperature", "hour", "sensor_id", "median"
    )
    correlation = hourly_medians.corr(min_periods=24)
    home_locations = (
        query(data_dir, "FROM sensor_registry")
        .to_pandas()
        .set_index("sensor_id")["home_location"]
    )
    components = {sensor: {sensor} for sensor in home_locations.index}
    degrees = dict.fromkeys(home_locations.index, 0)
    for a, b in combinations(
        home_locations.dropna().index.intersection(hourly_medians.columns), 2
    ):
        if home_locations[a] == home_locations[b] and correlation[a][b] >= 0.97:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
    for sensor, component in components.items():
        yield {
            "sensor_id": sensor,
            "group_id": min(component),
            "group_size": len(component),
            "links": degrees[sensor],
        }


REFERENCE_IMPLEMENTATIONS = {
    "robust_sensor_baseline": clipped,
    "cross_calibration_bias": biases,
    "multivariate_anomaly_scores": unusual,
    "correlated_sensor_groups": groups,
}
# Maps each predictive model to its prediction column and the reference SQL query for its other columns.
PREDICTION_MODELS = {
    "fault_risk_forecast": ("risk", "held_out_fault_hours"),
    "temperature_forecast": ("forecast", "held_out_hourly_temperatures"),
    "temperature_soft_sensor": ("estimate", "held_out_temperatures"),
}
EXACT_MATCH_CASES = [
    *(
        RunCase(name, snapshot)
        for name in REFERENCE_IMPLEMENTATIONS
        for snapshot in ("sample", "awkward")
    ),
    RunCase("robust_sensor_baseline", "awkward", as_if_huge=True),
    RunCase("cross_calibration_bias", "awkward", as_if_huge=True),
    RunCase("correlated_sensor_groups", "sample", as_if_huge=True),
]


@pytest.fixture(scope="module")
def results(side_by_side, snapshots):
    return side_by_side(lambda session, case: case.result(session, snapshots))


@pytest.mark.parametrize("case", EXACT_MATCH_CASES, ids=str)
def test_result_matches_reference_implementation(case, results, snapshots):
    expected = list(REFERENCE_IMPLEMENTATIONS[case.name](snapshots[case.snapshot]))
    assert expected
    assert_same_rows(results[case].result(), expected)


def assert_predicts_every_held_out_row(
    model_name: str, actual: pa.Table, data_dir: str
) -> None:
    prediction_column, query_name = PREDICTION_MODELS[model_name]
    assert actual.num_rows and np.isfinite(actual[prediction_column]).all()
    assert_same_rows(
        actual.drop_columns(prediction_column),
        query(data_dir, crosscheck.statement(query_name)),
    )


@parametrize_snapshots(*PREDICTION_MODELS)
def test_predictions_are_finite_and_cover_exactly_the_held_out_rows(
    case, results, snapshots
):
    assert_predicts_every_held_out_row(
        case.name, results[case].result(), snapshots[case.snapshot]
    )


@parametrize_snapshots("sensor_profile_clusters")
def test_profile_clusters_converge_with_low_inertia(case, results, snapshots):
    actual_pdf = results[case].result().to_pandas().set_index("sensor_id").sort_index()
    profiles = (
        silver(snapshots[case.snapshot])
        .groupby("sensor_id")[list(MEASURES)]
        .median()
        .dropna()
    )
    pd.testing.assert_frame_equal(actual_pdf[list(MEASURES)], profiles)
    points = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = points.groupby(actual_pdf["cluster_id"]).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert list(squared_distances.argmin(axis=1)) == list(actual_pdf["cluster_id"])
    assert squared_distances.min(axis=1).sum() <= 0.4 * points.size


@pytest.fixture(scope="module")
def readings(spark, snapshots):
    return snapshot.SILVER.read(spark, snapshots["sample"])


def backtest(model, readings_df, output_dir) -> tuple[pd.DataFrame, dict]:
    """Backtest a model and return its held-out predictions, sorted by key, and its reported scores."""
    predictions_df = model.backtest(
        readings_df, SNAPSHOT_CUTOFF, Folder(readings_df.sparkSession, str(output_dir))
    )
    sorted_pdf = (
        predictions_df.toArrow()
        .to_pandas()
        .sort_values(predictions_df.columns[:2], ignore_index=True)
    )
    return sorted_pdf, json.loads((output_dir / SCORES_FILE).read_text())


@pytest.mark.parametrize(
    ("model", "prediction", "share"),
    [(forecast, "forecast", 0.8), (soft_sensor, "estimate", 0.7)],
)
def test_temperature_models_beat_median_baseline_without_target_leakage(
    readings, tmp_path, model, prediction, share
):
    predictions_pdf, scores = backtest(model, readings, tmp_path / "true")
    assert np.isfinite(predictions_pdf[prediction]).all()
    errors = (predictions_pdf[prediction] - predictions_pdf["actual"]).abs()
    assert scores["model_error"] == pytest.approx(errors.clip(0, 10).mean())
    assert scores["model_error"] <= share * scores["median_error"]
    masked_temperature = F.when(
        F.col("timestamp") < to_timestamp_column(SNAPSHOT_CUTOFF), F.col("temperature")
    )
    masked_pdf, _ = backtest(
        model,
        readings.withColumn("temperature", masked_temperature).repartition(3),
        tmp_path / "blind",
    )
    assert list(masked_pdf[prediction]) == list(predictions_pdf[prediction])


def test_fault_risk_meets_auc_threshold_without_lookahead(readings, tmp_path):
    predictions_pdf, scores = backtest(fault_risk, readings, tmp_path / "all")
    positive_risks, negative_risks = (
        predictions_pdf["risk"][predictions_pdf["fails_next"] == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_risks[:, None] - negative_risks).mean() + 1) / 2
    assert auc >= 0.85
    assert scores["area_under_roc"] == pytest.approx(auc, abs=0.002)
    before_noon_df = readings.where(
        F.col("timestamp") < to_timestamp_column(SNAPSHOT_CUTOFF.replace(hour=12))
    )
    morning_pdf, _ = backtest(
        fault_risk, before_noon_df.repartition(3), tmp_path / "morning"
    )
    joined_pdf = morning_pdf.merge(predictions_pdf, on=["sensor_id", "hour_start"])
    assert len(joined_pdf) == len(morning_pdf) > 0
    assert list(joined_pdf["risk_x"]) == list(joined_pdf["risk_y"])


def test_discover_patterns_separates_and_labels_injected_fault_types(spark, tmp_path):
    fault_overrides = {
        "dark": {"status": "offline"},
        "cold": {"status": "degraded", "temperature": None},
    }
    silver_rows, rejected_events = [], []
    for fault_type in (*fault_overrides, "unit", "well"):
        for sensor in (f"{fault_type}-{i}" for i in range(4)):
            for time in (at(minutes=minute) for minute in range(0, 360, 10)):
                in_fault_window = at(hours=2) <= time < at(hours=4)
                if in_fault_window and fault_type == "unit":
                    rejected_events.append(make_event(sensor, time, pressure=101.3))
                else:
                    silver_rows.append(
                        make_silver_row(
                            sensor,
                            time,
                            **(
                                fault_overrides.get(fault_type, {})
                                if in_fault_window
                                else {}
                            ),
                        )
                    )
    dead_letters = (
        make_dead_letter(offset, event, msg_time=event["timestamp"])
        for offset, event in enumerate(rejected_events)
    )
    input_dfs = (
        create_df(spark, SILVER, silver_rows),
        create_df(spark, DEAD_LETTER, dead_letters),
        create_df(spark, REGISTRY, []),
    )
    faults_df = discover_patterns(*input_dfs, Folder(spark, str(tmp_path)), count=3)
    grouped = faults_df.groupBy(
        F.substring("sensor_id", 1, 4).alias("kind"),
        "pattern",
        "started_at",
        "ended_at",
    )
    assert values(
        grouped.count(), "kind", "pattern", "started_at", "ended_at", "count"
    ) == [
        ("cold", "gives no temperature, reports degraded", at(hours=2), at(hours=4), 4),
        ("dark", "reports offline", at(hours=2), at(hours=4), 4),
        ("unit", "pressure rejected", at(hours=2), at(hours=4), 4),
    ]


def test_area_under_roc_is_exact_for_many_distinct_scores(spark):
    scores_df = spark.range(6000, numPartitions=1).selectExpr(
        "id / 6000 AS risk", "id % 3 = 2 AS failed"
    )
    concordant_pairs = sum(2 * (i + 1) for i in range(2000))
    assert area_under_roc(scores_df, "risk", "failed") == pytest.approx(
        concordant_pairs / (2000 * 4000), abs=1e-12
    )
