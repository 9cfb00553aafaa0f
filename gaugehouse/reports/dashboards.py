"""Dashboard queries.

Each query looks back from ``as_of``, which defaults to the current time. There is no upper bound, so
sensors whose clocks run ahead remain visible.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    MINUTE,
    ceil_timestamp,
    floor_timestamp,
    to_timestamp_column,
    shift_timestamp,
)
from gaugehouse.functions.numbers import rounded_mean, rounded_percentage
from gaugehouse.schemas import STATUSES
from gaugehouse.sources import snapshot

RECENT_LOOKBACK = 5 * MINUTE
HEALTH_LOOKBACK = HOUR
TREND_LOOKBACK = DAY

AsOfTime = datetime | Column | None


def recent_minutes(gold: DataFrame, as_of: AsOfTime = None) -> DataFrame:
    """Return the gold rows from the last five minutes, newest first."""
    columns = [
        "sensor_id",
        "location",
        "avg_temperature",
        "avg_humidity",
        "event_count",
    ]
    recent = _filter_to_lookback(gold, as_of, RECENT_LOOKBACK).select(
        *columns, "window_start"
    )
    return recent.orderBy(F.desc("window_start"), "sensor_id", "location")


def health_by_sensor(gold: DataFrame, as_of: AsOfTime = None) -> DataFrame:
    """Return status counts and the percentage of active readings over the last hour, least healthy sensor first."""
    return (
        _filter_to_lookback(gold, as_of, HEALTH_LOOKBACK)
        .groupBy("sensor_id", "location")
        .agg(
            *(F.sum(f"{status}_count").alias(f"{status}_count") for status in STATUSES),
            F.sum("event_count").alias("total_event_count"),
            rounded_percentage(F.sum("active_count"), F.sum("event_count")).alias(
                "health_pct"
            ),
        )
        .orderBy(F.asc_nulls_last("health_pct"), "sensor_id", "location")
    )


def minute_trends(gold: DataFrame, as_of: AsOfTime = None) -> DataFrame:
    """Return the unweighted mean of the sensor averages per location and minute over the last day."""
    return (
        _filter_to_lookback(gold, as_of, TREND_LOOKBACK)
        .groupBy("window_start", "location")
        .agg(
            *(
                rounded_mean(name).alias(name)
                for name in ("avg_temperature", "avg_humidity")
            )
        )
        .orderBy("window_start", F.asc_nulls_last("location"))
    )


def weighted_trends(
    readings: DataFrame, as_of: AsOfTime = None, window: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return averages per location and full window over the last day, weighting every reading equally.

    Reads silver because gold's averages are rounded and do not record how many values they cover.
    """
    first_window = ceil_timestamp(
        shift_timestamp(to_timestamp_column(as_of), -TREND_LOOKBACK), window
    )
    return (
        readings.filter(F.col("timestamp") >= first_window)
        .groupBy(floor_timestamp("timestamp", window).alias("window_start"), "location")
        .agg(
            rounded_mean("temperature").alias("avg_temperature"),
            rounded_mean("humidity").alias("avg_humidity"),
            F.count("*").alias("event_count"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
    )


@dataclass(frozen=True)
class Dashboard:
    """A dashboard's query, source layer and lookback period."""

    compute: Callable[[DataFrame, AsOfTime], DataFrame]
    layer: str
    lookback: timedelta

    def show(
        self, read_since: Callable[[datetime], DataFrame], as_of: datetime
    ) -> DataFrame:
        """Compute the dashboard at ``as_of``, reading its layer only from the start of the lookback period."""
        return self.compute(read_since(as_of - self.lookback), as_of)

    def of_snapshot(
        self, spark: SparkSession, data_dir: str, as_of: datetime | None
    ) -> DataFrame:
        """Compute the dashboard from a snapshot, defaulting ``as_of`` to the layer's latest ``_processed_at``."""
        table = (snapshot.GOLD if self.layer == "gold" else snapshot.SILVER).open(
            spark, data_dir
        )
        if as_of is None:
            (last_processed_micros,) = (
                table.read().agg(F.unix_micros(F.max("_processed_at"))).first()
            )
            as_of = EPOCH + (last_processed_micros or 0) * MICROSECOND
        return self.show(table.read, as_of)


DASHBOARDS = {
    "realtime_metrics": Dashboard(recent_minutes, "gold", RECENT_LOOKBACK),
    "sensor_health": Dashboard(health_by_sensor, "gold", HEALTH_LOOKBACK),
    "historical_trends": Dashboard(minute_trends, "gold", TREND_LOOKBACK),
    "trend_5min": Dashboard(weighted_trends, "silver", TREND_LOOKBACK),
}


def realtime_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each sensor's recent per-minute metrics for the live panel, newest first."""
    return DASHBOARDS["realtime_metrics"].of_snapshot(spark, data_dir, as_of)


def sensor_health(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank sensors for the health panel by their percentage of active readings in the last hour."""
    return DASHBOARDS["sensor_health"].of_snapshot(spark, data_dir, as_of)


def historical_trends(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last day's average temperature and humidity per location and minute for the trend chart."""
    return DASHBOARDS["historical_trends"].of_snapshot(spark, data_dir, as_of)


def trend_5min(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last day's trends in five-minute windows, averaging readings rather than gold's averages."""
    return DASHBOARDS["trend_5min"].of_snapshot(spark, data_dir, as_of)


def _filter_to_lookback(
    gold: DataFrame, as_of: AsOfTime, lookback: timedelta
) -> DataFrame:
    return gold.filter(
        F.col("window_start") >= shift_timestamp(to_timestamp_column(as_of), -lookback)
    )
