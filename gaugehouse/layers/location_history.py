"""Sensor location history: a Type 2 slowly changing dimension that handles late-arriving readings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import EPOCH, MICROSECOND, to_timestamp_column
from gaugehouse.functions.rules import is_within_clock_skew
from gaugehouse.operators.series import find_runs, cumulative, with_running_aggregates
from gaugehouse.schemas import TIMESTAMP, LONG, STRING, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.scratch import materialize, scratch_folder

LOCATION_HISTORY_SCHEMA = schema_of(
    sensor_id=STRING,
    stay=LONG,
    location=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
_HISTORY_KEY = ["sensor_id", "stay"]


def open_history_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the history table at ``path``, partitioned by ``valid_to`` day. Open intervals have their own partition."""
    return ParquetTable(
        spark, path, Layout(LOCATION_HISTORY_SCHEMA, ByDay("valid_to"), _HISTORY_KEY)
    )


def build_history(readings: DataFrame, history: ParquetTable) -> None:
    """Overwrite the history with one interval per run of a sensor's consecutive readings at the same location."""
    history.replace_all(_build_location_intervals(_to_location_observations(readings)))


def update_history(
    new_readings: DataFrame, all_readings: DataFrame, history: ParquetTable
) -> None:
    """Merge ``new_readings`` into the history. ``all_readings`` must include the new readings.

    A late reading may split an interval, and only the readings show when the sensor returned. Each
    affected sensor is therefore recomputed from its earliest new reading, continuing the interval in
    effect at that time. Adding readings never reduces the interval count, so an upsert by interval
    number (``stay``) replaces all stale rows. Intervals that ended before the earliest new reading
    are neither read nor written.
    """
    affected_sensors = materialize(
        _to_location_observations(new_readings)
        .groupBy("sensor_id")
        .agg(F.min("timestamp").alias("since"))
    )
    (earliest,) = affected_sensors.agg(F.unix_micros(F.min("since"))).first()
    if earliest is None:
        return
    earliest = EPOCH + earliest * MICROSECOND
    open_intervals = history.read_partitions_of(
        affected_sensors.withColumn("valid_to", F.lit(None).cast(TIMESTAMP))
    )
    candidates = (
        history.read(since=earliest)
        .union(open_intervals)
        .join(affected_sensors, "sensor_id")
    )
    affected_intervals = candidates.filter("valid_to IS NULL OR valid_to >= since")
    seed_struct = F.struct(
        F.col("valid_from").alias("timestamp"), "location", F.col("stay").alias("stays")
    )
    seed_observations = (
        affected_intervals.filter(F.col("valid_from") < F.col("since"))
        .groupBy("sensor_id")
        .agg(F.max(seed_struct).alias("ongoing"))
        .select("sensor_id", "ongoing.*")
    )
    # The global lower bound can be pushed down to the scan; the per-sensor bound cannot.
    recent_readings = all_readings.filter(
        F.col("timestamp") >= to_timestamp_column(earliest)
    )
    observations = (
        _to_location_observations(recent_readings)
        .join(affected_sensors, "sensor_id")
        .filter(F.col("timestamp") >= F.col("since"))
    )
    history.upsert(
        _build_location_intervals(
            observations.drop("since").unionByName(seed_observations)
        ),
        moving=affected_intervals,
    )


def sensor_location_history(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2025, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the location history from rows processed before ``split_at``, merge in the rest and return it."""
    readings = snapshot.SILVER.read(spark, data_dir)
    is_before_split = F.col("_processed_at") < to_timestamp_column(split_at)
    history = open_history_table(spark, scratch_folder(spark, "stays").path)
    build_history(readings.filter(is_before_split), history)
    update_history(readings.filter(~is_before_split), readings, history)
    return history.read()


def _to_location_observations(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter((F.col("location") != "") & is_within_clock_skew())
    return valid_readings.select(
        "sensor_id", "timestamp", "location", F.lit(1).cast("long").alias("stays")
    )


def _build_location_intervals(observations: DataFrame) -> DataFrame:
    """Build numbered intervals. ``stays`` is 1 for a reading, or the existing interval's number for a seed row."""
    runs = find_runs(
        observations, ["sensor_id"], ["location"], summaries={"stays": (F.max, "stays")}
    )
    intervals = runs.select(
        "sensor_id",
        "stays",
        "location",
        F.col("first_at").alias("valid_from"),
        F.col("next_run.first_at").alias("valid_to"),
    )
    numbered = with_running_aggregates(
        materialize(intervals),
        ["sensor_id"],
        ["valid_from"],
        stay=cumulative(F.sum, "stays"),
    )
    return numbered.select(LOCATION_HISTORY_SCHEMA.fieldNames())
