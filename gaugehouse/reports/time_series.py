"""Resampling, time weighting, downsampling and smoothing of irregular readings for charts and models."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.columns import matching_condition_names
from gaugehouse.functions.instants import (
    HOUR,
    MINUTE,
    SECOND,
    floor_timestamp,
    hour_start,
    to_micros,
    micros_between,
    periods_since_epoch,
    shift_timestamp,
)
from gaugehouse.functions.numbers import is_finite
from gaugehouse.operators.series import after, with_running_aggregates
from gaugehouse.operators.smoothing import with_decayed_mean
from gaugehouse.schemas import READING_KEY
from gaugehouse.sources import snapshot


def finite_series(readings: DataFrame, measure: str = "temperature") -> DataFrame:
    """Select the sensor id, timestamp and value of the readings where ``measure`` is finite."""
    return readings.filter(is_finite(measure)).select(*READING_KEY, measure)


def resample(
    readings: DataFrame, step: timedelta = 5 * MINUTE, max_gap: timedelta = HOUR
) -> DataFrame:
    """Average temperature per sensor and time slot; short gaps are linearly interpolated and marked ``filled``."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
    slot = F.col("slot")
    slot_offset = F.col("ahead")
    value = F.col("temperature")
    slots_to_next = F.lead(slot).over(sensor_window) - slot
    slots = (
        finite_series(readings)
        .groupBy("sensor_id", periods_since_epoch("timestamp", step).alias("slot"))
        .agg(F.avg(value).alias("temperature"), F.count("*").alias("readings"))
        .withColumn(
            "span", F.when(slots_to_next <= max_gap // step, slots_to_next).otherwise(1)
        )
        .withColumn("rise", F.lead(value).over(sensor_window) - value)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
    )
    is_filled = slot_offset > 0
    interpolated = value + F.col("rise") * slot_offset / F.col("span")
    return slots.select(
        "sensor_id",
        F.timestamp_micros((slot + slot_offset) * to_micros(step)).alias("slot_start"),
        F.when(is_filled, interpolated).otherwise(value).alias("temperature"),
        F.when(is_filled, 0).otherwise(F.col("readings")).alias("readings"),
        is_filled.alias("filled"),
    )


def time_weighted_average(readings: DataFrame) -> DataFrame:
    """Compute the time-weighted average temperature per sensor and hour.

    Each value is carried forward to the next reading for at most an hour, so it spans at most two hourly windows.
    """
    with_next = with_running_aggregates(
        finite_series(readings),
        ["sensor_id"],
        ["timestamp"],
        next_at=after(F.min, "timestamp"),
    )
    valid_until = F.least("next_at", shift_timestamp("timestamp", HOUR))
    reading_hour = floor_timestamp("timestamp", HOUR)
    next_hour = shift_timestamp(reading_hour, HOUR)

    def build_segment(hour: Column, start: Column, end: Column) -> Column:
        return F.struct(
            hour.alias("hour_start"), micros_between(start, end).alias("held")
        )

    segments = F.array(
        build_segment(
            reading_hour, F.col("timestamp"), F.least(valid_until, next_hour)
        ),
        build_segment(next_hour, next_hour, valid_until),
    )
    return (
        with_next.select("sensor_id", "temperature", F.inline(segments))
        .filter(F.col("held") > 0)
        .groupBy("sensor_id", "hour_start")
        .agg(
            (F.sum("held") / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(F.col("temperature") * F.col("held")) / F.sum("held")).alias(
                "avg_temperature"
            ),
        )
    )


def hourly_extremes(readings: DataFrame) -> DataFrame:
    """Return the first, last, min and max temperature readings per sensor and hour, labelled in ``roles``.

    This is M4 downsampling: at one pixel per hour, the line chart looks the same as with all readings.
    """
    timestamp = F.col("timestamp")
    value = F.col("temperature")
    reading = F.struct(timestamp, value)
    aggregates = {
        "first": F.min(reading),
        "last": F.max(reading),
        "min": F.min_by(reading, F.struct(value, timestamp)),
        "max": F.min_by(reading, F.struct(-value, timestamp)),
    }
    roles = matching_condition_names(
        **{role: F.col(f"{role}.timestamp") == timestamp for role in aggregates}
    )
    return (
        finite_series(readings)
        .groupBy("sensor_id", hour_start())
        .agg(*(aggregate.alias(role) for role, aggregate in aggregates.items()))
        .select(
            "sensor_id", *aggregates, F.inline(F.array_distinct(F.array(*aggregates)))
        )
        .select(*READING_KEY, "temperature", roles.alias("roles"))
    )


def smoothed_humidity(
    readings: DataFrame, half_life: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return each humidity reading with the sensor's exponentially weighted moving average."""
    series = finite_series(readings, "humidity")
    return with_decayed_mean(
        series, ["sensor_id"], "timestamp", "humidity", half_life, "smoothed"
    )


def regular_grid_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to a regular grid for charts and models, interpolating gaps of up to an hour."""
    return resample(snapshot.SILVER.read(spark, data_dir))


def time_weighted_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly average temperatures, weighting each value by its duration."""
    return time_weighted_average(snapshot.SILVER.read(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor to at most four points per hour, preserving the shape of its chart."""
    return hourly_extremes(snapshot.SILVER.read(spark, data_dir))


def smoothed_trend(
    spark: SparkSession, data_dir: str, half_life: timedelta = 30 * MINUTE
) -> DataFrame:
    """Smooth humidity with a moving average that accounts for irregular sampling intervals."""
    return smoothed_humidity(snapshot.SILVER.read(spark, data_dir), half_life)
