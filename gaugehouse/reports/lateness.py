"""Reports on ingestion lag, out-of-order arrivals, clock skew and simulated watermark drops."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.columns import first_matching_condition_name
from gaugehouse.functions.instants import (
    MINUTE,
    floor_timestamp,
    hour_start,
    seconds_between,
    shift_timestamp,
)
from gaugehouse.functions.rules import BASIC_RULES, MAX_CLOCK_LAG, is_not_future_dated
from gaugehouse.operators.parsing import parse_payloads
from gaugehouse.operators.quantiles import exact_quantiles
from gaugehouse.operators.series import before, offset_slice, with_running_aggregates
from gaugehouse.schemas import PROVENANCE_COLUMNS, READING_KEY, event_fields
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize

# Target ingestion latency, and the allowed lateness for streaming metrics.
TARGET_SECONDS = 5
ALLOWED_LATENESS_SECONDS = 300
WATERMARK_DELAY_MINUTES = (1, 5, 15, 60, 360)


def hourly_lag(bronze: DataFrame) -> DataFrame:
    """Compute counts and exact percentiles of event-to-ingestion lag, in seconds, per ingestion hour."""
    lag = F.col("lag")
    lags = bronze.filter(F.isnotnull("timestamp")).select(
        hour_start("_ingested_at"),
        seconds_between("timestamp", "_ingested_at").alias("lag"),
    )
    return exact_quantiles(
        lags,
        ["hour_start"],
        {f"p{percent}_lag": ("lag", percent / 100) for percent in (50, 95, 99)},
        F.count("*").alias("row_count"),
        F.count_if(lag < 0).alias("ahead"),
        F.count_if((lag >= 0) & (lag < TARGET_SECONDS)).alias("within_5s"),
        F.count_if(lag > ALLOWED_LATENESS_SECONDS).alias("over_5min"),
    )


def count_out_of_order_by_sensor(bronze: DataFrame) -> DataFrame:
    """Count each sensor's out-of-order deliveries within a Kafka partition and report their maximum lateness.

    Future-dated readings are excluded because they would make every subsequent delivery look late.
    """
    deliveries = (
        bronze.filter(is_not_future_dated("_ingested_at"))
        .select(*READING_KEY, *PROVENANCE_COLUMNS)
        .dropna()
        .distinct()
    )
    # Break ties by timestamp, so rows that share an offset are never out of order relative to each other.
    with_running_max = with_running_aggregates(
        deliveries,
        ["sensor_id", "_kafka_topic", "_kafka_partition"],
        ["_kafka_offset", "timestamp"],
        offset_slice("_kafka_offset"),
        newest=before(F.max, "timestamp"),
    )
    seconds_behind = seconds_between("timestamp", "newest")
    return with_running_max.groupBy("sensor_id").agg(
        F.count("*").alias("deliveries"),
        F.count_if(seconds_behind > 0).alias("out_of_order"),
        F.greatest(F.max(seconds_behind), F.lit(0.0)).alias("max_behind_seconds"),
    )


def simulate_watermark_drops(
    bronze: DataFrame, delays: Sequence[int] = WATERMARK_DELAY_MINUTES
) -> DataFrame:
    """Count the valid rows that each watermark delay, in minutes, would drop and the sensors affected.

    Each ingestion run is treated as a micro-batch. A row is dropped if its one-minute window ended at
    or before the watermark: the maximum event time of all earlier runs minus the delay.
    """
    valid_rows = bronze.filter(
        BASIC_RULES.passes() & is_not_future_dated("_ingested_at")
    )
    runs = valid_rows.groupBy("_ingested_at").agg(F.max("timestamp").alias("newest"))
    prior_max_times = materialize(
        with_running_aggregates(
            runs, [], ["_ingested_at"], newest=before(F.max, "newest")
        )
    )
    seconds_late = seconds_between(
        shift_timestamp(floor_timestamp("timestamp", MINUTE), MINUTE), "newest"
    )
    per_sensor = (
        valid_rows.join(prior_max_times, "_ingested_at")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("taken"),
            *(
                F.count_if(seconds_late >= 60 * delay).alias(f"lost_{delay}")
                for delay in delays
            ),
        )
    )
    outcomes = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.zeroifnull(F.sum("taken")).alias("row_count"),
            F.zeroifnull(F.sum(f"lost_{delay}")).alias("lost_rows"),
            F.count_if(F.col(f"lost_{delay}") > 0).alias("sensors_hit"),
        )
        for delay in delays
    ]
    return per_sensor.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def estimate_clock_skew(
    messages: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Estimate each sensor's clock skew relative to the broker and report the first matching ``finding``.

    Network latency can only make a reading look older, so ``offset_seconds`` is estimated from the
    fastest deliveries: the 90th percentile of event time minus broker time. Readings that are off by
    over a week indicate a clock jump; they are excluded from the estimate and counted in ``jumped``.
    """
    raw_offset = seconds_between("msg_time", "timestamp")
    plausible_offset = F.when(
        F.abs(raw_offset) <= MAX_CLOCK_LAG.total_seconds(), raw_offset
    )
    parsed = parse_payloads(messages, event_fields(*READING_KEY)).dropna(
        subset=READING_KEY
    )
    sensor_offsets = exact_quantiles(
        materialize(parsed.select("sensor_id", plausible_offset.alias("offset"))),
        ["sensor_id"],
        {"offset_seconds": ("offset", 0.9)},
        F.count("*").alias("messages"),
        F.count_if(F.isnull("offset")).alias("jumped"),
    )
    offset = F.col("offset_seconds")
    max_offset = tolerance.total_seconds()
    finding = first_matching_condition_name(
        ahead=offset > max_offset,
        behind=offset < -max_offset,
        jumps=F.col("jumped") > 0,
        ok=F.lit(True),
    )
    return sensor_offsets.withColumn("finding", finding)


def sensor_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensors whose clocks run ahead, lag or jump, which puts their readings in the wrong windows."""
    return estimate_clock_skew(snapshot.MESSAGES.read(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag from sensor to bronze as counts and percentiles."""
    return hourly_lag(snapshot.BRONZE.read(spark, data_dir))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sensors deliver readings out of order, which streaming jobs must handle."""
    return count_out_of_order_by_sensor(snapshot.BRONZE.read(spark, data_dir))


def watermark_loss_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate five candidate watermark delays on bronze to estimate how much data each would drop."""
    return simulate_watermark_drops(snapshot.BRONZE.read(spark, data_dir))
