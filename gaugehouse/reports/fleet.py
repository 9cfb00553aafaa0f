"""Fleet reports: sensor inventory, reliability, availability and maintenance priorities."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.columns import first_matching_condition_name
from gaugehouse.functions.instants import (
    HOUR,
    SECOND,
    ceil_timestamp,
    floor_timestamp,
    hour_start,
    to_timestamp_column,
    to_micros,
    micros_between,
    to_utc_date,
    in_time_range,
)
from gaugehouse.functions.numbers import sum_where, integer_divide
from gaugehouse.functions.rules import is_within_clock_skew, is_active
from gaugehouse.operators.series import before, find_runs, with_running_aggregates
from gaugehouse.schemas import READING_KEY, STATUSES
from gaugehouse.sources import snapshot


def audit_inventory(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """List every reporting or registered sensor with its latest reading and the first matching ``finding``."""
    reporting_sensors = (
        readings.filter(is_within_clock_skew())
        .groupBy("sensor_id", "location")
        .agg(F.count("*").alias("readings"), F.max("timestamp").alias("last_at"))
        .groupBy("sensor_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.max("last_at").alias("last_at"),
            F.max_by("location", "last_at").alias("last_location"),
        )
    )
    finding = first_matching_condition_name(
        unregistered=F.isnull("registered"),
        never_seen=F.isnull("readings"),
        sends_after_retirement=F.col("last_at") > F.col("retired_at"),
        misplaced=F.col("last_location") != F.col("home_location"),
        ok=F.lit(True),
    )
    return reporting_sensors.join(
        registry.withColumn("registered", F.lit(True)), "sensor_id", "full"
    ).select(
        "sensor_id",
        F.zeroifnull("readings").alias("readings"),
        "last_at",
        "last_location",
        finding.alias("finding"),
    )


def find_status_episodes(readings: DataFrame) -> DataFrame:
    """Find each sensor's maximal runs of readings with the same status, and the status that followed each."""
    return find_runs(readings, ["sensor_id"], ["status"]).select(
        "sensor_id",
        F.col("first_at").alias("started_at"),
        "last_at",
        "status",
        "readings",
        F.col("next_run.first_at").alias("ended_at"),
        F.col("next_run.status").alias("next_status"),
    )


def compute_reliability(
    readings: DataFrame, registry: DataFrame, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute uptime, downtime, failures, recoveries, MTBF and MTTR per model and firmware.

    The interval between two readings with a known status is attributed to the earlier status. The
    state during a gap longer than ``max_gap`` is unknown, so it counts as neither uptime nor downtime.
    """
    intervals = with_running_aggregates(
        readings.filter(F.col("status").isin(*STATUSES)).select(
            *READING_KEY, is_active().alias("up")
        ),
        ["sensor_id"],
        ["timestamp"],
        previous=before(F.max, "timestamp"),
        previous_up=before(F.max, F.when(F.col("up"), F.col("timestamp"))),
    )
    duration_micros = micros_between("previous", "timestamp")
    was_up = F.equal_null("previous", "previous_up")
    is_up = F.col("up")
    totals = {
        "up_seconds": sum_where(duration_micros, was_up) / to_micros(SECOND),
        "down_seconds": sum_where(duration_micros, ~was_up) / to_micros(SECOND),
        "failures": F.count_if(was_up & ~is_up),
        "recoveries": F.count_if(~was_up & is_up),
    }
    return (
        intervals.filter(duration_micros <= to_micros(max_gap))
        .groupBy("sensor_id")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .join(registry, "sensor_id", "left")
        .groupBy("model", "firmware")
        .agg(
            F.count("*").alias("sensors"), *(F.sum(name).alias(name) for name in totals)
        )
        .withColumn("mtbf_seconds", F.try_divide("up_seconds", "failures"))
        .withColumn("mttr_seconds", F.try_divide("down_seconds", "recoveries"))
    )


def compute_availability(
    readings: DataFrame, registry: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Compute the number and percentage of full service hours in which each registered sensor reported."""
    service_periods = registry.select(
        "sensor_id",
        ceil_timestamp(
            F.greatest("installed_at", to_timestamp_column(since)), HOUR
        ).alias("opens"),
        floor_timestamp(F.least("retired_at", to_timestamp_column(until)), HOUR).alias(
            "closes"
        ),
    )
    hourly_health = (
        readings.filter(in_time_range("timestamp", since, until))
        .groupBy("sensor_id", hour_start())
        .agg(F.bool_or(is_active()).alias("healthy"))
    )
    expected_hours = F.greatest(
        integer_divide(micros_between("opens", "closes"), to_micros(HOUR)), F.lit(0)
    )
    in_service = (F.col("hour_start") >= F.col("opens")) & (
        F.col("hour_start") < F.col("closes")
    )
    return (
        service_periods.join(hourly_health, "sensor_id", "left")
        .groupBy("sensor_id", expected_hours.alias("expected_hours"))
        .agg(
            F.count_if(in_service).alias("reported_hours"),
            F.count_if(in_service & F.col("healthy")).alias("healthy_hours"),
        )
        .withColumn("availability_pct", _percentage("reported_hours", "expected_hours"))
    )


def rank_unhealthy_sensors(gold: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` sensors by share of unhealthy readings per day and location.

    Spark applies the limit within each task first, so a skewed location is not shuffled in full.
    """
    rank_window = Window.partitionBy("event_day", "location").orderBy(
        F.desc("unhealthy_share"), F.desc("total_event_count"), "sensor_id"
    )
    metric_cols = ["total_event_count", "unhealthy_count", "unhealthy_share"]
    return (
        gold.groupBy(
            to_utc_date("window_start").alias("event_day"), "location", "sensor_id"
        )
        .agg(
            F.sum("event_count").alias("total_event_count"),
            F.sum(F.col("degraded_count") + F.col("offline_count")).alias(
                "unhealthy_count"
            ),
        )
        .filter("total_event_count > 0 AND unhealthy_count > 0")
        .withColumn(
            "unhealthy_share", F.col("unhealthy_count") / F.col("total_event_count")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("event_day", "location", "place", "sensor_id", *metric_cols)
    )


def fleet_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the manually maintained registry and the sensors that send data."""
    return audit_inventory(
        snapshot.SILVER.read(spark, data_dir), snapshot.REGISTRY.read(spark, data_dir)
    )


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reading statuses as a timeline of faults and recoveries per sensor."""
    return find_status_episodes(snapshot.SILVER.read(spark, data_dir))


def reliability_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean time between failures and mean time to recovery per model and firmware."""
    readings = snapshot.SILVER.read(spark, data_dir)
    return compute_reliability(readings, snapshot.REGISTRY.read(spark, data_dir))


def sensor_availability(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 10, 30, tzinfo=UTC),
    until: datetime = datetime(2025, 11, 1, 20, tzinfo=UTC),
) -> DataFrame:
    """Report each registered sensor's percentage of service hours with at least one reading."""
    readings = snapshot.SILVER.read(spark, data_dir)
    return compute_availability(
        readings, snapshot.REGISTRY.read(spark, data_dir), since, until
    )


def worst_sensors_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three least healthy sensors per location and day to prioritize maintenance."""
    return rank_unhealthy_sensors(snapshot.GOLD.read(spark, data_dir))


def _percentage(numerator: str, denominator: str) -> Column:
    return F.try_divide(100 * F.col(numerator), F.col(denominator))
