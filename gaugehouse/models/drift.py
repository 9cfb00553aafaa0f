"""Estimate each sensor's pH drift and humidity bias for calibration planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.instants import (
    DAY,
    HOUR,
    floor_timestamp,
    hour_start,
    to_micros,
    micros_between,
)
from gaugehouse.functions.numbers import is_finite
from gaugehouse.functions.rules import is_within_clock_skew, is_active
from gaugehouse.operators.hot_groups import transform_by_group_size
from gaugehouse.operators.quantiles import hourly_medians
from gaugehouse.session import repartition_for_parallelism
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize

_LEVEL_KEY = ["hour_start", "location"]
_BIAS_KEY = ["location", "sensor_id"]


def fit_ph_trends(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a least-squares line per sensor of pH against days since its first active reading.

    Moments are computed per hour, with time relative to the start of that hour, and then pooled. With
    time relative to the epoch, a span of a few seconds would be lost to floating-point rounding.
    """
    elapsed_days = _days_between(floor_timestamp("timestamp", HOUR), "timestamp")
    hourly_moments = (
        readings.filter(is_finite("ph") & is_active() & is_within_clock_skew())
        .groupBy("sensor_id", hour_start())
        .agg(
            F.count("*").alias("readings"),
            F.min("timestamp").alias("first_at"),
            F.min("ph").alias("least"),
            F.max("ph").alias("greatest"),
            F.avg(elapsed_days).alias("day"),
            F.avg("ph").alias("ph"),
            F.var_pop(elapsed_days).alias("day_day"),
            F.covar_pop(elapsed_days, "ph").alias("day_ph"),
            F.var_pop("ph").alias("ph_ph"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id")
    weight = F.col("readings")
    hour_offset = _days_between(F.min("first_at").over(sensor_window), "hour_start")

    def weighted_mean(column: str) -> Column:
        return F.sum(weight * F.col(column)).over(sensor_window) / F.sum(weight).over(
            sensor_window
        )

    def comoment(a: str, b: str) -> Column:
        between_hours = (F.col(a) - F.col(f"mean_{a}")) * (
            F.col(b) - F.col(f"mean_{b}")
        )
        return F.sum(weight * (F.col(f"{a}_{b}") + between_hours))

    has_variance = F.min("least") < F.max("greatest")
    slope = F.when(
        has_variance, F.try_divide(comoment("day", "ph"), comoment("day", "day"))
    ).otherwise(0.0)
    r_squared = F.try_divide(slope * comoment("day", "ph"), comoment("ph", "ph"))
    return (
        hourly_moments.withColumn("day", F.col("day") + hour_offset)
        .withColumns({"mean_day": weighted_mean("day"), "mean_ph": weighted_mean("ph")})
        .groupBy("sensor_id")
        .agg(
            F.sum(weight).alias("readings"),
            (F.first("mean_ph") - slope * F.first("mean_day")).alias("start_ph"),
            slope.alias("drift_per_day"),
            F.when(has_variance, r_squared).alias("r_squared"),
        )
        .filter(F.col("readings") >= min_readings)
    )


def estimate_humidity_biases(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each sensor's humidity ``bias`` relative to co-located sensors.

    An hourly median is modelled as the location's level in that hour plus the sensor's bias. Levels
    and biases are fitted by alternating least squares, which avoids pairwise sensor comparisons.
    """
    with_location = readings.filter(F.col("location") != "")
    medians = materialize(hourly_medians(with_location, _BIAS_KEY, "humidity"))
    multi_sensor_hours = medians.groupBy(_LEVEL_KEY).count().filter("count > 1")
    return transform_by_group_size(
        medians.join(multi_sensor_hours, _LEVEL_KEY, "left_semi"),
        ["location"],
        in_one_task=lambda df: _fit_biases_with_windows(df, iterations),
        spread=lambda df: _fit_biases_with_joins(materialize(df), iterations),
    )


def ph_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pH probe's drift rate, which indicates when it is due for calibration."""
    return fit_ph_trends(snapshot.SILVER.read(spark, data_dir))


def cross_calibration_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a humidity correction for each sensor by comparing it with co-located sensors."""
    return estimate_humidity_biases(snapshot.SILVER.read(spark, data_dir))


def _days_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(DAY)


def _mean_residual(effect_col: str) -> Column:
    return F.avg(F.col("humidity") - F.col(effect_col))


def _aggregate_biases(medians_with_levels: DataFrame) -> DataFrame:
    per_sensor = medians_with_levels.groupBy(_BIAS_KEY)
    return per_sensor.agg(
        F.count("*").alias("hours"), _mean_residual("level").alias("bias")
    )


def _fit_biases_with_windows(medians: DataFrame, iterations: int) -> DataFrame:
    """Fit biases with window functions. Both window keys include location, so all iterations share one shuffle."""

    def mean_residual_over(key: Sequence[str], effect_col: str) -> Column:
        # Each iteration sorts the rows twice; a leading hash key avoids string comparisons.
        return _mean_residual(effect_col).over(
            Window.partitionBy(F.xxhash64(*key), *key)
        )

    level = mean_residual_over(_LEVEL_KEY, "bias")
    bias = mean_residual_over(_BIAS_KEY, "level")
    medians = (
        repartition_for_parallelism(medians, "location")
        .withColumn("bias", F.lit(0.0))
        .withColumn("level", level)
    )
    for _ in range(iterations - 1):
        medians = medians.withColumn("bias", bias).withColumn("level", level)
    return _aggregate_biases(medians)


def _fit_biases_with_joins(medians: DataFrame, iterations: int) -> DataFrame:
    medians_with_bias = medians.withColumn("bias", F.lit(0.0))
    biases = None
    for _ in range(iterations):
        levels = medians_with_bias.groupBy(_LEVEL_KEY).agg(
            _mean_residual("bias").alias("level")
        )
        biases = materialize(
            _aggregate_biases(medians.join(levels, _LEVEL_KEY)), superseding=biases
        )
        medians_with_bias = medians.join(biases, _BIAS_KEY)
    return biases
