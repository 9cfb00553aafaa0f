"""Maintain a table of each sensor's latest reading from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.rules import is_not_future_dated, is_active
from gaugehouse.schemas import EVENT, TIMESTAMP, LONG, VALUE_COLUMNS, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByHash, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.runner import StreamRun

SENSOR_STATE = schema_of(EVENT, last_active_at=TIMESTAMP, readings=LONG)
_SENSORS_PER_BUCKET = 5000


def state_table(spark: SparkSession, path: str, fleet_size: int = 1) -> ParquetTable:
    """Open the sensor state table at ``path``. For a new table, ``fleet_size`` determines the bucket count.

    A batch rewrites only the buckets that contain updated sensors.
    """
    key_cols = ["sensor_id"]
    num_buckets = 1 + fleet_size // _SENSORS_PER_BUCKET
    return ParquetTable(
        spark, path, Layout(SENSOR_STATE, ByHash(key_cols, num_buckets), key_cols)
    )


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest reading by event time, its last active time and its reading count.

    Future-dated readings are ignored because one could otherwise remain the latest for years.
    """
    per_sensor = readings.filter(is_not_future_dated()).groupBy("sensor_id")
    return per_sensor.agg(
        F.max_by(F.struct("timestamp", *VALUE_COLUMNS), "timestamp").alias("latest"),
        F.max(F.when(is_active(), F.col("timestamp"))).alias("last_active_at"),
        F.count("*").alias("readings"),
    ).select("sensor_id", "latest.*", "last_active_at", "readings")


def start_latest_state(
    readings: DataFrame, table: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the state of the sensors updated by each micro-batch.

    Aggregates are held in checkpointed state, so replaying a batch is idempotent.
    """
    table.prepare()
    latest_df = latest_per_sensor(readings)
    return run.to_handler(
        latest_df, lambda updates, _: table.upsert(updates), output_mode="update"
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into a table of each sensor's latest reading, and return that table."""
    work_dir = scratch_folder(spark, "latest")
    (fleet_size,) = (
        snapshot.SILVER.read(spark, data_dir)
        .agg(F.approx_count_distinct("sensor_id"))
        .first()
    )
    table = state_table(spark, work_dir / "state", fleet_size)
    readings = snapshot.SILVER.stream(spark, data_dir)
    start_latest_state(
        readings, table, StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return table.read()
