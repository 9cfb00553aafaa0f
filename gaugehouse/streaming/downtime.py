"""Downtime alerts that open when a sensor stops reporting and close when it resumes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.instants import HOUR, to_micros, micros_between
from gaugehouse.functions.rules import is_within_clock_skew
from gaugehouse.operators.scalars import collect_timestamp_literal
from gaugehouse.operators.series import merge_spans
from gaugehouse.schemas import BOOLEAN, TIMESTAMP, STRING, schema_of
from gaugehouse.session import cached
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.runner import StreamRun

# Ongoing gaps share one partition, so an offline sensor does not keep an old daily partition active.
_LAYOUT = Layout(
    schema_of(
        sensor_id=STRING,
        awake_from=TIMESTAMP,
        silent_from=TIMESTAMP,
        back_at=TIMESTAMP,
        last_status=STRING,
        raised=BOOLEAN,
    ),
    ByDay("back_at"),
)


class DowntimeAlerts:
    """A table of alerts for reporting gaps longer than ``max_gap``.

    The only state is one row per span of sensor activity, along with the gap that follows it.
    Each batch is applied by merging spans, which is idempotent and lets a late reading split or
    retract an alert. Ongoing gaps are measured against the latest event time across all sensors.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_gap: timedelta = 2 * HOUR
    ) -> None:
        self._table = ParquetTable(spark, path, _LAYOUT)
        self._allowed = max_gap

    def start(self, readings: DataFrame, run: StreamRun) -> StreamingQuery:
        """Consume a silver stream. Readings with excessive clock skew do not count as activity."""
        self._table.prepare()
        activity_spans = _to_spans(
            readings.filter(is_within_clock_skew()), "timestamp", "timestamp", "status"
        )
        return run.to_handler(activity_spans, lambda spans, _: self._merge(spans))

    def read(self) -> DataFrame:
        """Return the alerts raised so far. ``back_at`` is null while the sensor is still offline."""
        alerts = self._table.read().filter("raised")
        return alerts.select("sensor_id", "silent_from", "back_at", "last_status")

    def _merge(self, spans: DataFrame) -> None:
        with cached(self._unite(spans)) as new_spans:
            batch_start = collect_timestamp_literal(new_spans, F.min("first_at"))
            may_change = F.isnull("back_at") | (F.col("back_at") >= batch_start)
            stored_df = self._table.read().filter(may_change)
            combined_spans = _to_spans(
                stored_df, "awake_from", "silent_from", "last_status"
            ).unionByName(new_spans)
            max_event_time = collect_timestamp_literal(combined_spans, F.max("last_at"))
            resumed_at = F.lead("first_at").over(
                Window.partitionBy("sensor_id").orderBy("first_at")
            )
            gap_micros = micros_between(
                "last_at", F.coalesce(resumed_at, max_event_time)
            )
            merged_spans = self._unite(combined_spans).select(
                "sensor_id",
                F.col("first_at").alias("awake_from"),
                F.col("last_at").alias("silent_from"),
                resumed_at.alias("back_at"),
                F.col("last.status").alias("last_status"),
                (gap_micros > to_micros(self._allowed)).alias("raised"),
            )
            self._table.replace_where(may_change, merged_spans)

    def _unite(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["sensor_id"], self._allowed, last=F.max)


def stream_downtime_alerts(
    spark: SparkSession, data_dir: str, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Stream silver and return an alert for each gap longer than ``max_gap``, including ongoing gaps."""
    work_dir = scratch_folder(spark, "downtime")
    alerts = DowntimeAlerts(spark, work_dir / "alerts", max_gap)
    readings = snapshot.SILVER.stream(spark, data_dir)
    alerts.start(readings, StreamRun(work_dir / "checkpoint")).awaitTermination()
    return alerts.read()


def _to_spans(
    df: DataFrame, start_col: str, end_col: str, status_col: str
) -> DataFrame:
    return df.select(
        "sensor_id",
        F.col(start_col).alias("first_at"),
        F.col(end_col).alias("last_at"),
        F.struct(F.col(end_col).alias("at"), F.col(status_col).alias("status")).alias(
            "last"
        ),
    )
