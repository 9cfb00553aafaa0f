"""Detect sensor anomalies that range checks miss: stuck values, spikes, peer outliers and level shifts."""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gaugehouse.functions.numbers import is_finite
from gaugehouse.functions.rules import is_within_clock_skew
from gaugehouse.operators.quantiles import exact_medians, hourly_medians
from gaugehouse.operators.series import find_runs, with_trailing_aggregates
from gaugehouse.reports.time_series import finite_series
from gaugehouse.schemas import DOUBLE, TIMESTAMP, STRING, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize


def find_stuck_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find each sensor's runs of consecutive readings with identical humidity, pressure and pH."""
    value_cols = ["humidity", "pressure", "ph"]
    all_finite = is_finite("humidity") & is_finite("pressure") & is_finite("ph")
    is_stuck = all_finite & (F.col("readings") >= min_readings)
    runs = find_runs(readings, ["sensor_id"], value_cols, keep=is_stuck)
    return runs.select("sensor_id", "first_at", "last_at", "readings", *value_cols)


def find_temperature_spikes(
    readings: DataFrame, window_size: int = 30, threshold: float = 4.0
) -> DataFrame:
    """Find readings over ``threshold`` standard deviations from the mean of the previous ``window_size`` readings.

    A constant baseline has a standard deviation of exactly 0 and flags nothing.
    """
    with_baseline = with_trailing_aggregates(
        finite_series(readings),
        ["sensor_id"],
        "timestamp",
        window_size,
        baseline_mean=F.avg("temperature"),
        baseline_stddev=F.stddev_samp("temperature"),
    )
    zscore = F.try_divide(
        F.col("temperature") - F.col("baseline_mean"), F.col("baseline_stddev")
    )
    scored = with_baseline.withColumn("zscore", zscore)
    return scored.where((F.abs("zscore") > threshold) & ~F.isnan("zscore"))


def compare_with_peers(
    readings: DataFrame, tolerance: float = 3.000001, min_sensors: int = 3
) -> DataFrame:
    """Compare each sensor's hourly median temperature with the median of all sensors at its location.

    The median of medians weights every sensor equally, regardless of its reporting frequency.
    """
    with_location = readings.where(F.col("location") != "")
    group_keys = ["location", "hour_start"]
    sensor_medians = materialize(
        hourly_medians(with_location, ["location", "sensor_id"], "temperature")
    )
    location_medians = exact_medians(
        sensor_medians,
        group_keys,
        F.count("*").alias("sensors"),
        location_median="temperature",
    )
    return sensor_medians.join(
        location_medians.where(F.col("sensors") >= min_sensors), group_keys
    ).select(
        *group_keys,
        "sensor_id",
        "sensors",
        F.col("temperature").alias("sensor_median"),
        "location_median",
        (F.abs(F.col("temperature") - F.col("location_median")) > tolerance).alias(
            "deviates"
        ),
    )


def detect_ph_level_shifts(
    readings: DataFrame,
    baseline_hours: int = 12,
    slack: float = 0.0625,
    threshold: float = 0.500001,
) -> DataFrame:
    """Return the alarms from a two-sided cumulative sum (CUSUM) over each sensor's hourly median pH.

    The sums accumulate deviations beyond ``slack`` from the mean of the first ``baseline_hours`` medians
    and reset after each alarm. Resets make the computation sequential, so the sorted rows are streamed
    through a scan that tracks just the two sums. Each hour contributes one value, whatever its reading count.
    """
    schema = schema_of(
        sensor_id=STRING,
        hour_start=TIMESTAMP,
        direction=STRING,
        baseline=DOUBLE,
        score=DOUBLE,
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_alarms(rows: Iterator[dict]) -> Iterator[dict]:
        for _, sensor_rows in groupby(rows, itemgetter("sensor_id")):
            baseline = (
                sum(row["ph"] for row in islice(sensor_rows, baseline_hours))
                / baseline_hours
            )
            upper_sum = 0.0
            lower_sum = 0.0
            for row in sensor_rows:
                upper_sum = max(0.0, upper_sum + row["ph"] - baseline - slack)
                lower_sum = max(0.0, lower_sum + baseline - row["ph"] - slack)
                if (score := max(upper_sum, lower_sum)) > threshold:
                    yield row | {
                        "direction": "up" if upper_sum > threshold else "down",
                        "baseline": baseline,
                        "score": score,
                    }
                    upper_sum = lower_sum = 0.0

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alarms = generate_alarms(row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(alarms, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    medians = hourly_medians(
        readings.where(is_within_clock_skew()), ["sensor_id"], "ph"
    )
    with_micros = medians.withColumn("hour_start", F.unix_micros("hour_start"))
    return (
        with_micros.repartition("sensor_id")
        .sortWithinPartitions("sensor_id", "hour_start")
        .mapInArrow(scan_partition, schema)
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_readings: int = 5
) -> DataFrame:
    """List the periods in which a stuck sensor sent valid but identical values."""
    return find_stuck_runs(snapshot.SILVER.read(spark, data_dir), min_readings)


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in temperature, the only measurement that cleaning does not validate."""
    return find_temperature_spikes(snapshot.SILVER.read(spark, data_dir))


def peer_deviation(
    spark: SparkSession, data_dir: str, tolerance: float = 3.000001
) -> DataFrame:
    """Flag sensors whose hourly median temperature deviates from the median for their location."""
    return compare_with_peers(snapshot.SILVER.read(spark, data_dir), tolerance)


def level_shift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for pH probes whose level has shifted from their initial baseline."""
    return detect_ph_level_shifts(snapshot.SILVER.read(spark, data_dir))
