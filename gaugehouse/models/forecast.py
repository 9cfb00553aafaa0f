"""Hourly temperature forecasts per sensor, based on daily seasonality and the recent level."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.instants import (
    HOUR,
    ceil_timestamp,
    to_timestamp_column,
    to_micros,
)
from gaugehouse.functions.numbers import finite_or_null
from gaugehouse.functions.rules import is_within_clock_skew
from gaugehouse.models.evaluation import SNAPSHOT_CUTOFF, compute_capped_mae, report
from gaugehouse.models.features import time_of_day_features, outlier_bounds
from gaugehouse.operators.linear import fit_linear_models, linear_prediction
from gaugehouse.operators.quantiles import hourly_medians
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import materialize, output_folder, save

MIN_HOURS = 24
HORIZON_HOURS = 24
_RECENT_HOURS = 12
_CYCLE_RIDGE = 0.02


def fit_daily_cycles(history: DataFrame) -> DataFrame:
    """Fit a daily sinusoid and compute the ``median`` for each sensor with enough hourly values.

    Extreme outliers are excluded from the fit. The intercept is then adjusted by the median residual
    of the most recent hours, to account for sensor drift or relocation.
    """
    temperature = F.col("temperature")
    cycle_features = time_of_day_features("hour_start")
    sensor_window = Window.partitionBy("sensor_id")
    quartiles = F.col("quartiles")
    hourly_features = history.withColumns(
        {
            "hours": F.count("*").over(sensor_window),
            "quartiles": F.percentile(temperature, [0.25, 0.5, 0.75]).over(
                sensor_window
            ),
            "age": F.row_number().over(sensor_window.orderBy(F.desc("hour_start"))),
            **cycle_features,
        }
    ).filter(F.col("hours") >= MIN_HOURS)
    inliers = hourly_features.filter(
        temperature.between(*outlier_bounds(quartiles[0], quartiles[2]))
    )
    models = fit_linear_models(
        inliers,
        ["sensor_id"],
        "temperature",
        dict.fromkeys(cycle_features, _CYCLE_RIDGE),
    )
    median_residual = F.median(
        temperature - linear_prediction([F.col(name) for name in cycle_features])
    )
    return (
        hourly_features.filter(F.col("age") <= _RECENT_HOURS)
        .join(models, "sensor_id")
        .groupBy("sensor_id")
        .agg(
            (F.first("intercept") + median_residual).alias("intercept"),
            F.first("slopes").alias("slopes"),
            F.first(quartiles[1]).alias("median"),
        )
    )


def forecast_from_cycles(
    models: DataFrame, start: datetime, hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return each fitted sensor's ``forecast`` and ``median`` for ``hours`` hours from ``start``."""
    start_micros = F.unix_micros(ceil_timestamp(to_timestamp_column(start), HOUR))
    steps = models.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    )
    horizon = steps.withColumn(
        "hour_start",
        F.timestamp_micros(start_micros + F.col("ahead") * to_micros(HOUR)),
    )
    prediction = finite_or_null(
        F.round(linear_prediction(list(time_of_day_features("hour_start").values())), 4)
    )
    return horizon.select(
        "sensor_id",
        "hour_start",
        F.coalesce(prediction, "median").alias("forecast"),
        "median",
    )


def backtest(readings: DataFrame, cutoff: datetime, folder: Folder) -> DataFrame:
    """Save the forecasts made at ``cutoff`` alongside the actual values, and report the forecast error."""
    series = materialize(
        hourly_medians(
            readings.filter(is_within_clock_skew()), ["sensor_id"], "temperature"
        )
    )
    models = fit_daily_cycles(
        series.filter(F.col("hour_start") <= to_timestamp_column(cutoff - HOUR))
    )
    actuals = series.withColumnRenamed("temperature", "actual")
    join_keys = ["sensor_id", "hour_start"]
    forecasts = save(
        forecast_from_cycles(models, cutoff).join(actuals, join_keys, "left"),
        folder / "forecasts",
    )
    report(
        folder,
        compute_capped_mae(forecasts, model_error="forecast", median_error="median"),
    )
    return forecasts.select(*join_keys, "actual", "forecast")


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SNAPSHOT_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Forecast a day of hourly temperatures per sensor and evaluate against the actual values."""
    folder = output_folder(spark, path, "forecast")
    return backtest(snapshot.SILVER.read(spark, data_dir), cutoff, folder)
