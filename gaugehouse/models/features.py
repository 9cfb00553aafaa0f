"""Feature engineering shared by several models."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.instants import (
    DAY,
    HOUR,
    floor_timestamp,
    hour_start,
    to_micros,
    micros_between,
)
from gaugehouse.functions.numbers import finite_or_null
from gaugehouse.functions.rules import is_within_clock_skew, is_unhealthy
from gaugehouse.schemas import MEASURES

# Sensors report two decimal places, so a smaller standard deviation is not meaningful.
_RESOLUTION = 0.01


def time_of_day_features(time_col: str) -> dict[str, Column]:
    """Encode the time of day as sine and cosine, so that a linear model can fit daily seasonality."""
    angle = micros_between(floor_timestamp(time_col, DAY), time_col) * (
        2 * math.pi / to_micros(DAY)
    )
    return {"cycle_sine": F.sin(angle), "cycle_cosine": F.cos(angle)}


def outlier_bounds(
    first_quartile: Column, third_quartile: Column
) -> tuple[Column, Column]:
    """Return the lower and upper bounds for detecting extreme outliers (Tukey's outer fences)."""
    margin = 3 * (third_quartile - first_quartile)
    return first_quartile - margin, third_quartile + margin


def build_hourly_features(readings: DataFrame) -> DataFrame:
    """Compute health features per sensor for each hour with readings. No row depends on a later hour.

    ``noise`` is the log ratio of the measures' standard deviation to the sensor's running baseline.
    ``late_noise`` is the same for the second half of the hour. Each is null with too few readings.
    """
    is_second_half = micros_between(
        floor_timestamp("timestamp", HOUR), "timestamp"
    ) >= to_micros(HOUR / 2)

    def log_stddev(value: Column) -> Column:
        return F.log(finite_or_null(F.stddev_samp(value)) + _RESOLUTION)

    hourly_stats = (
        readings.filter(is_within_clock_skew())
        .groupBy("sensor_id", hour_start())
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_unhealthy()).alias("unhealthy"),
            F.count_if(F.col("status") == "offline").alias("offline"),
            F.count(finite_or_null("temperature")).alias("temperatures"),
            F.max_by(is_unhealthy(), "timestamp").alias("ends_unhealthy"),
            *(
                log_stddev(finite_or_null(name)).alias(f"whole_{name}")
                for name in MEASURES
            ),
            *(
                log_stddev(F.when(is_second_half, finite_or_null(name))).alias(
                    f"late_{name}"
                )
                for name in MEASURES
            ),
        )
    )
    cumulative_window = Window.partitionBy("sensor_id").orderBy("hour_start")
    baselines = {
        f"usual_{name}": F.avg(f"whole_{name}").over(cumulative_window)
        for name in MEASURES
    }

    def excess_noise(prefix: str) -> Column:
        """Return the second-largest excess over baseline, so that a spike in one measure is ignored."""
        excesses = F.array(
            *(F.col(f"{prefix}_{name}") - F.col(f"usual_{name}") for name in MEASURES)
        )
        return F.sort_array(excesses, asc=False)[1]

    health_cols = ["readings", "unhealthy", "offline", "temperatures", "ends_unhealthy"]
    return hourly_stats.withColumns(baselines).select(
        "sensor_id",
        "hour_start",
        *health_cols,
        excess_noise("whole").alias("noise"),
        excess_noise("late").alias("late_noise"),
    )


def value_at_hour_offset(value: Column | str, offset_hours: int) -> Column:
    """Return the value in the sensor's next (1) or previous (-1) clock hour, or null if that hour is missing."""
    window = Window.partitionBy("sensor_id").orderBy("hour_start")
    offset_start = F.lead("hour_start", offset_hours).over(window)
    is_adjacent = micros_between(
        "hour_start", offset_start
    ) == offset_hours * to_micros(HOUR)
    return F.when(is_adjacent, F.lead(value, offset_hours).over(window))
