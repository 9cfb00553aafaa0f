"""Alerts for sensors that repeatedly send invalid readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import HOUR, hour_start
from gaugehouse.layers.dead_letters import parse_dead_letters
from gaugehouse.schemas import TIMESTAMP, LONG, READING_KEY, STRING, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.ledger import IncrementalView, Step
from gaugehouse.streaming.runner import StreamRun

_REJECTED_READING = schema_of(
    sensor_id=STRING,
    hour_start=TIMESTAMP,
    timestamp=TIMESTAMP,
    first_sent=TIMESTAMP,
    last_sent=TIMESTAMP,
)
MALFUNCTION_ALERT = schema_of(
    sensor_id=STRING,
    hour_start=TIMESTAMP,
    rejected_readings=LONG,
    first_sent=TIMESTAMP,
    last_sent=TIMESTAMP,
)


def malfunction_view(
    spark: SparkSession, path: str, min_readings: int = 5, period: timedelta = HOUR
) -> IncrementalView:
    """Build a dead-letter stream view with one alert per sensor and hour with at least ``min_readings`` rejects.

    Only distinct readings are counted, so redelivered dead letters do not trigger alerts. An alert
    appears as soon as the threshold is reached, and its metrics are updated for the rest of the hour.
    """
    if period % HOUR:
        raise ValueError(f"the period must be whole hours, not {period}")

    def build_alerts(rejects: DataFrame) -> DataFrame:
        hourly_rejects = rejects.groupBy("sensor_id", "hour_start").agg(
            F.count_distinct("timestamp").alias("rejected_readings"),
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
        )
        return hourly_rejects.filter(F.col("rejected_readings") >= min_readings)

    rejects = Step(_rejected_readings, _REJECTED_READING, "hour_start")
    return IncrementalView(
        spark,
        path,
        rejects,
        _merge_rejects,
        Step(build_alerts, MALFUNCTION_ALERT, "hour_start"),
        period,
    )


def stream_malfunction_alerts(
    spark: SparkSession, data_dir: str, min_readings: int = 5
) -> DataFrame:
    """Stream dead letters and return alerts for sensors with at least ``min_readings`` rejects in an hour."""
    work_dir = scratch_folder(spark, "malfunctions")
    view = malfunction_view(spark, work_dir / "alerts", min_readings)
    letters = snapshot.DEAD_LETTERS.stream(spark, data_dir)
    view.start(letters, StreamRun(work_dir / "checkpoint")).awaitTermination()
    return view.read()


def _rejected_readings(letters: DataFrame) -> DataFrame:
    keyed_df = parse_dead_letters(letters, *READING_KEY).dropna(subset=READING_KEY)
    sent_time_cols = dict.fromkeys(("first_sent", "last_sent"), F.col("msg_time"))
    return _merge_rejects(
        keyed_df.withColumns(sent_time_cols | {"hour_start": hour_start("msg_time")})
    )


def _merge_rejects(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy(*READING_KEY, "hour_start").agg(
        F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent")
    )
