"""Predict which non-faulty sensors will be degraded or offline in the next hour.

A sensor's measurements become noisy an hour or two before it reports a fault. A logistic regression
combines that noise with early unhealthy statuses and whether a fault has just ended.
"""

import json
import math
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import HOUR, to_timestamp_column
from gaugehouse.models.evaluation import SNAPSHOT_CUTOFF, area_under_roc, report
from gaugehouse.models.features import build_hourly_features, value_at_hour_offset
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import materialize, output_folder

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class RiskModel:
    """A linear model of the log-odds of a fault in the next hour."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "RiskModel":
        """Fit on the output of ``label_non_faulty_hours``. The risk is constant unless both classes are present."""
        label = F.col("fails_next")
        n_positive, n_negative = examples.agg(
            F.count_if(label), F.count_if(~label)
        ).first()
        if not (n_positive and n_negative):
            return cls(math.log((n_positive + 1) / (n_negative + 1)), {})
        feature_names = examples.select("signs.*").columns
        training_data = examples.select(
            array_to_vector(F.array("signs.*")).alias("features"),
            label.cast("int").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(training_data)
        return cls(
            model.intercept,
            dict(zip(feature_names, map(float, model.coefficients), strict=True)),
        )

    @classmethod
    def load(cls, folder: Folder) -> "RiskModel":
        """Load a saved model from ``folder``."""
        return cls(**json.loads(folder.read_text(_MODEL_FILE)))

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder`` as JSON."""
        folder.write_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    def risk(self) -> Column:
        """Return the fault probability, rounded to hide differences caused by summation order during fitting."""
        terms = (weight * F.col("signs")[name] for name, weight in self.weights.items())
        return F.round(1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), 6)


def label_non_faulty_hours(readings: DataFrame) -> DataFrame:
    """Return each non-faulty sensor-hour with its features (``signs``) and label (``fails_next``).

    An hour is faulty if over half of its readings are unhealthy. ``fails_next`` is null when the
    next clock hour has no readings, as is the case for the current hour.
    """
    is_faulty = 2 * F.col("unhealthy") > F.col("readings")
    was_faulty = value_at_hour_offset(is_faulty, -1).cast("int")

    def clip_at_zero(noise: Column | str) -> Column:
        return F.greatest(noise, F.lit(0.0))

    features = {
        "noise": clip_at_zero("noise"),
        "late_noise": clip_at_zero(F.coalesce("late_noise", "noise")),
        "previous_noise": clip_at_zero(value_at_hour_offset("noise", -1)),
        "unhealthy_share": F.col("unhealthy") / F.col("readings"),
        "ends_unhealthy": F.col("ends_unhealthy"),
        "was_faulty": was_faulty,
        "noise_after_fault": was_faulty * clip_at_zero("noise"),
    }
    feature_cols = (
        F.zeroifnull(feature.cast("double")).alias(name)
        for name, feature in features.items()
    )
    return (
        build_hourly_features(readings)
        .withColumns(
            {
                "fails_next": value_at_hour_offset(is_faulty, 1),
                "signs": F.struct(*feature_cols),
            }
        )
        .filter(~is_faulty)
        .select("sensor_id", "hour_start", "fails_next", "signs")
    )


def backtest(readings: DataFrame, cutoff: datetime, folder: Folder) -> DataFrame:
    """Train on the hours whose labels were known at ``cutoff``, save the model, and score the later hours."""
    labelled_hours = materialize(
        label_non_faulty_hours(readings).filter(F.isnotnull("fails_next"))
    )
    label_known_at_cutoff = F.col("hour_start") <= to_timestamp_column(
        cutoff - 2 * HOUR
    )
    RiskModel.fit(labelled_hours.filter(label_known_at_cutoff)).save(folder)
    test_data = labelled_hours.filter(
        F.col("hour_start") >= to_timestamp_column(cutoff)
    )
    scored = test_data.withColumn("risk", RiskModel.load(folder).risk()).drop("signs")
    report(folder, {"area_under_roc": area_under_roc(scored, "risk", "fails_next")})
    return scored


def fault_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SNAPSHOT_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Train a model of next-hour fault risk for non-faulty sensors and score the held-out hours."""
    folder = output_folder(spark, path, "fault-risk")
    return backtest(snapshot.SILVER.read(spark, data_dir), cutoff, folder)
