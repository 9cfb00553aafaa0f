"""Streaming metrics per location, aggregated over sliding windows with a one-minute slide."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import (
    HOUR,
    MINUTE,
    floor_timestamp,
    to_interval_string,
)
from gaugehouse.functions.numbers import finite_or_null
from gaugehouse.functions.rules import is_unhealthy
from gaugehouse.schemas import DOUBLE, TIMESTAMP, LONG, STRING, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.ledger import IncrementalView, Step
from gaugehouse.streaming.runner import StreamRun

_MINUTE_TOTALS = schema_of(
    minute=TIMESTAMP,
    location=STRING,
    event_count=LONG,
    unhealthy_count=LONG,
    temperature_count=LONG,
    temperature_sum=DOUBLE,
    max_temperature=DOUBLE,
)
SLIDING_METRICS = schema_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    location=STRING,
    event_count=LONG,
    unhealthy_count=LONG,
    avg_temperature=DOUBLE,
    max_temperature=DOUBLE,
)


def sliding_metrics_view(
    spark: SparkSession,
    path: str,
    length: timedelta = 5 * MINUTE,
    period: timedelta = HOUR,
) -> IncrementalView:
    """Build a view over a silver stream with one row per location and window of ``length``.

    Readings are pre-aggregated by minute, so only those totals are expanded into overlapping windows.
    """
    minute_step = Step(_minute_totals, _MINUTE_TOTALS, "minute")
    window_step = Step(
        lambda totals: _aggregate_sliding_windows(totals, length),
        SLIDING_METRICS,
        "window_start",
    )
    return IncrementalView(
        spark,
        path,
        minute_step,
        _merge_minute_totals,
        window_step,
        period,
        lookahead=length - MINUTE,
    )


def stream_sliding_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver stream per location over five-minute windows that slide every minute."""
    scratch_dir = scratch_folder(spark, "sliding")
    view = sliding_metrics_view(spark, scratch_dir / "metrics")
    readings = snapshot.SILVER.stream(spark, data_dir)
    view.start(readings, StreamRun(scratch_dir / "checkpoint")).awaitTermination()
    return view.read()


def _minute_totals(readings: DataFrame) -> DataFrame:
    temperature = finite_or_null("temperature")
    return readings.groupBy(
        floor_timestamp("timestamp", MINUTE).alias("minute"), "location"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(is_unhealthy()).alias("unhealthy_count"),
        F.count(temperature).alias("temperature_count"),
        F.sum(temperature).alias("temperature_sum"),
        F.max(temperature).alias("max_temperature"),
    )


def _merge_minute_totals(minutes: DataFrame) -> DataFrame:
    sum_columns = (
        "event_count",
        "unhealthy_count",
        "temperature_count",
        "temperature_sum",
    )
    max_temperature = F.max("max_temperature").alias("max_temperature")
    return minutes.groupBy("minute", "location").agg(
        *(F.sum(name).alias(name) for name in sum_columns), max_temperature
    )


def _aggregate_sliding_windows(minutes: DataFrame, length: timedelta) -> DataFrame:
    window = F.window("minute", to_interval_string(length), to_interval_string(MINUTE))
    metrics = minutes.groupBy(window, "location").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("unhealthy_count").alias("unhealthy_count"),
        F.try_divide(F.sum("temperature_sum"), F.sum("temperature_count")).alias(
            "avg_temperature"
        ),
        F.max("max_temperature").alias("max_temperature"),
    )
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return metrics.withColumns(bounds).drop("window")
