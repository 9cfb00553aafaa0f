"""Sessionize readings per sensor to monitor duty cycles and connection failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.instants import HOUR, MINUTE, floor_timestamp
from gaugehouse.functions.numbers import finite_or_null
from gaugehouse.operators.series import merge_spans
from gaugehouse.schemas import DOUBLE, TIMESTAMP, LONG, STRING, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.ledger import IncrementalView, Step
from gaugehouse.streaming.runner import StreamRun

_SESSION_FRAGMENT = schema_of(
    sensor_id=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    readings=LONG,
    temperature_count=LONG,
    temperature_sum=DOUBLE,
)
_TOTALS = dict.fromkeys(("readings", "temperature_count", "temperature_sum"), F.sum)


class ReportingSessions:
    """Sessions of readings at most ``gap`` apart. A late-arriving reading may merge two sessions.

    Sessions are stored as fragments split at period boundaries and merged on read, so a batch
    rewrites only the periods it affects, even if a session spans years.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = 5 * MINUTE,
        period: timedelta = HOUR,
    ) -> None:
        self._gap, self._period = gap, period
        merge_step = Step(self._join_within_periods, _SESSION_FRAGMENT, "first_at")
        self._view = IncrementalView(
            spark, path, merge_step, merge_step.apply, merge_step, period
        )

    def start(self, readings: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that incrementally updates sessions from a silver stream."""
        temperature = finite_or_null("temperature")
        fragments = readings.select(
            "sensor_id",
            F.col("timestamp").alias("first_at"),
            F.col("timestamp").alias("last_at"),
            F.lit(1).alias("readings"),
            temperature.isNotNull().cast("int").alias("temperature_count"),
            temperature.alias("temperature_sum"),
        )
        return self._view.start(fragments, run)

    def read(self) -> DataFrame:
        """Return all sessions, including each sensor's open session."""
        sessions = merge_spans(self._view.read(), ["sensor_id"], self._gap, **_TOTALS)
        avg_temperature = F.try_divide("temperature_sum", "temperature_count").alias(
            "avg_temperature"
        )
        return sessions.select(
            "sensor_id", "first_at", "last_at", "readings", avg_temperature
        )

    def _join_within_periods(self, fragments: DataFrame) -> DataFrame:
        with_period = fragments.withColumn(
            "period", floor_timestamp("first_at", self._period)
        )
        return merge_spans(
            with_period, ["sensor_id", "period"], self._gap, **_TOTALS
        ).drop("period")


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the silver stream per sensor, with at most five minutes between readings."""
    scratch_dir = scratch_folder(spark, "sessions")
    sessions = ReportingSessions(spark, scratch_dir / "sessions")
    readings = snapshot.SILVER.stream(spark, data_dir)
    sessions.start(readings, StreamRun(scratch_dir / "checkpoint")).awaitTermination()
    return sessions.read()
