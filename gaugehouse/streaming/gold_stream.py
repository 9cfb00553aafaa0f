"""Streaming gold metrics with a watermark: each window is finalized once and late readings are dropped.

The batch refresh in ``gaugehouse.layers.gold`` includes all late data but keeps updating its rows.
Use this mode for consumers that need each row exactly once.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.instants import (
    MINUTE,
    to_timestamp_column,
    to_interval_string,
    shift_timestamp,
)
from gaugehouse.functions.rules import is_not_future_dated
from gaugehouse.layers.metrics import Metrics
from gaugehouse.schemas import EVENT, GOLD, TIMESTAMP, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.runner import StreamRun

ALLOWED_LATENESS = 5 * MINUTE
# Spark's watermark starts at the Unix epoch, so readings from a clock reset to just before 1970 are late
# from the first batch. Shifting event time by 2,000 years avoids this, but also shows in progress reports.
_EVENT_TIME_SHIFT = timedelta(days=730_485)


def start_final_metrics(
    readings: DataFrame,
    gold: Feed,
    run: StreamRun,
    watermark_delay: timedelta = ALLOWED_LATENESS,
    window: timedelta = MINUTE,
) -> StreamingQuery:
    """Aggregate a silver stream and append each window to ``gold`` once the watermark passes its end.

    Future-dated readings are ignored because one bad clock would close the windows of all sensors.
    Do not limit the source's batch size: files are not in event-time order, so a backlog would be dropped as late.
    """
    metric_spec = Metrics.between(readings.schema, gold.schema)
    shift = _EVENT_TIME_SHIFT // window * window
    unshifted_bounds = {
        f"window_{bound}": shift_timestamp(f"window.{bound}", -shift)
        for bound in ("start", "end")
    }
    metrics = (
        readings.filter(is_not_future_dated())
        .withColumn("timestamp", shift_timestamp("timestamp", shift))
        .withWatermark("timestamp", to_interval_string(watermark_delay))
        .groupBy(
            F.window("timestamp", to_interval_string(window)), "sensor_id", "location"
        )
        .agg(*metric_spec.totals())
        .select("window", "sensor_id", "location", *metric_spec.finished())
        .withColumns(unshifted_bounds | {"_processed_at": F.current_timestamp()})
    )
    return run.to_feed(metrics, gold)


def stream_gold_watermark(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2025, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Stream silver in two batches with a restart in between, and return the finalized one-minute windows."""
    work_dir = scratch_folder(spark, "final-metrics")
    input_feed = Feed(
        spark, work_dir / "inbox", schema_of(EVENT, _processed_at=TIMESTAMP)
    )
    gold = Feed(spark, work_dir / "gold", GOLD)
    readings = snapshot.SILVER.read(spark, data_dir)
    is_before_split = F.col("_processed_at") < to_timestamp_column(split_at)
    for batch_filter in (is_before_split, ~is_before_split):
        input_feed.append(readings.filter(batch_filter))
        start_final_metrics(
            input_feed.stream(), gold, StreamRun(work_dir / "checkpoint")
        ).awaitTermination()
    return gold.read().drop("_processed_at")
