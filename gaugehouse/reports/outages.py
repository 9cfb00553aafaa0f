"""Concurrent sensor outages at a location, which suggest a power or network failure."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.instants import HOUR
from gaugehouse.functions.rules import is_within_clock_skew
from gaugehouse.operators.series import merge_spans, cumulative, with_running_aggregates
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize


def find_outages(readings: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Return the gaps between a sensor's consecutive readings that exceed ``gap_threshold``.

    An outage runs from ``silent_from`` to ``back_at``; ``previously_back_at`` is the end of the previous one.
    """
    point_spans = readings.selectExpr(
        "sensor_id", "timestamp AS first_at", "timestamp AS last_at"
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_at")
    has_previous_outage = F.lag("first_at").over(sensor_window).isNotNull()
    return (
        merge_spans(point_spans, ["sensor_id"], gap_threshold)
        .select(
            "sensor_id",
            F.col("last_at").alias("silent_from"),
            F.lead("first_at").over(sensor_window).alias("back_at"),
            F.when(has_previous_outage, F.col("first_at")).alias("previously_back_at"),
        )
        .filter(F.isnotnull("back_at"))
    )


def find_concurrent_outages(
    readings: DataFrame,
    registry: DataFrame,
    gap_threshold: timedelta = 2 * HOUR,
    min_sensors: int = 2,
) -> DataFrame:
    """Return the maximal intervals in which at least ``min_sensors`` sensors of a home location were down.

    A running sum over outage start and end events gives the number of sensors down at each timestamp,
    which avoids a self-join of the outages.
    """
    home_locations = registry.select(
        "sensor_id", F.col("home_location").alias("location")
    ).dropna()
    outages = materialize(
        find_outages(readings.filter(is_within_clock_skew()), gap_threshold).join(
            home_locations, "sensor_id"
        )
    )
    deltas = (
        outages.selectExpr(
            "location", "stack(2, silent_from, 1, back_at, -1) AS (at, change)"
        )
        .groupBy("location", "at")
        .agg(F.sum("change").alias("change"))
    )
    down_counts = materialize(
        with_running_aggregates(
            deltas, ["location"], ["at"], level=cumulative(F.sum, "change")
        )
    )
    is_outage = F.col("level") >= min_sensors
    was_outage = F.col("level") - F.col("change") >= min_sensors
    latest_start = cumulative(F.max, F.when(is_outage & ~was_outage, F.col("at")))
    events = with_running_aggregates(
        down_counts, ["location"], ["at"], started_at=latest_start
    ).filter(is_outage | was_outage)

    # Count each sensor once: those down at the start of the interval, plus those that first go down during it.
    outage_starts = outages.selectExpr(
        "location", "silent_from AS at", "sensor_id", "previously_back_at"
    )
    started_at = F.col("started_at")
    is_newly_down = (
        is_outage
        & (F.col("at") > started_at)
        & (F.ifnull("previously_back_at", started_at) <= started_at)
    )
    initial_count = F.max(F.when(F.col("at") == started_at, F.col("level")))
    return (
        events.join(outage_starts, ["location", "at"], "left")
        .groupBy("location", "started_at")
        .agg(
            F.max("at").alias("ended_at"),
            F.max("level").alias("peak_sensors"),
            (initial_count + F.count(F.when(is_newly_down, F.col("sensor_id")))).alias(
                "sensors"
            ),
        )
    )


def location_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which at least two sensors at one location were down concurrently."""
    readings = snapshot.SILVER.read(spark, data_dir)
    return find_concurrent_outages(readings, snapshot.REGISTRY.read(spark, data_dir))
