"""A soft sensor that imputes missing temperatures from the other fields of a reading.

Relative humidity falls as the air warms, at a rate that depends on the location, so each sensor gets
its own linear model over humidity and the time of day.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import to_timestamp_column
from gaugehouse.functions.numbers import finite_or_null, is_finite
from gaugehouse.functions.rules import is_within_clock_skew
from gaugehouse.models.evaluation import SNAPSHOT_CUTOFF, compute_capped_mae, report
from gaugehouse.models.features import time_of_day_features, outlier_bounds
from gaugehouse.operators.linear import fit_linear_models, linear_prediction
from gaugehouse.operators.quantiles import exact_quantiles
from gaugehouse.schemas import READING_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import materialize, output_folder, save

MIN_READINGS = 30
_RIDGE = {"humidity": 0.5, "cycle_sine": 0.02, "cycle_cosine": 0.02}


def fit_soft_sensors(readings: DataFrame) -> DataFrame:
    """Return a linear model, its valid humidity range and the median temperature per sensor.

    Sensors with too few temperature readings are excluded. Spikes and error codes are filtered out
    before fitting, using outlier bounds from each sensor's own quartiles.
    """
    measured = readings.filter(is_finite("temperature"))
    bounded_cols = ("temperature", "humidity")
    quartiles = {f"{name}_q{n}": (name, n / 4) for name in bounded_cols for n in (1, 3)}
    sensor_stats = exact_quantiles(
        measured,
        ["sensor_id"],
        {**quartiles, "median": ("temperature", 0.5)},
        F.count("*").alias("readings"),
    )
    bounds = [
        bound.alias(f"{name}_{side}")
        for name in bounded_cols
        for side, bound in zip(
            ("low", "high"),
            outlier_bounds(F.col(f"{name}_q1"), F.col(f"{name}_q3")),
            strict=True,
        )
    ]
    sensor_bounds = materialize(
        sensor_stats.filter(F.col("readings") >= MIN_READINGS).select(
            "sensor_id", "median", *bounds
        )
    )
    inliers = measured.join(sensor_bounds, "sensor_id").filter(
        " AND ".join(
            f"{name} BETWEEN {name}_low AND {name}_high" for name in bounded_cols
        )
    )
    models = fit_linear_models(
        inliers.withColumns(time_of_day_features("timestamp")),
        ["sensor_id"],
        "temperature",
        _RIDGE,
    )
    return sensor_bounds.join(models, "sensor_id", "left")


def estimate_temperatures(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Return the readings of fitted sensors, with a finite ``estimate`` and the sensor's ``median``."""
    clamped_humidity = F.greatest("humidity_low", F.least("humidity_high", "humidity"))
    prediction = finite_or_null(
        linear_prediction(
            [clamped_humidity, *time_of_day_features("timestamp").values()]
        )
    )
    estimate = F.coalesce(F.round(prediction, 4), "median").alias("estimate")
    return readings.join(models, "sensor_id").select(
        *readings.columns, estimate, "median"
    )


def backtest(readings: DataFrame, cutoff: datetime, folder: Folder) -> DataFrame:
    """Fit on the readings before ``cutoff``, save the models, and estimate the later readings."""
    valid_readings = readings.filter(is_within_clock_skew())
    is_train = F.col("timestamp") < to_timestamp_column(cutoff)
    models = save(fit_soft_sensors(valid_readings.filter(is_train)), folder / "model")
    holdout = valid_readings.filter(~is_train).withColumn(
        "actual", finite_or_null("temperature")
    )
    estimates = estimate_temperatures(holdout, models)
    report(
        folder,
        compute_capped_mae(estimates, model_error="estimate", median_error="median"),
    )
    return estimates.select(*READING_KEY, "actual", "estimate")


def temperature_soft_sensor(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SNAPSHOT_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Model each sensor's temperature from its other fields, and estimate it for the held-out readings."""
    folder = output_folder(spark, path, "soft-sensor")
    return backtest(snapshot.SILVER.read(spark, data_dir), cutoff, folder)
