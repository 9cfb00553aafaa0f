"""Registry of the streaming jobs that the ``watch`` command can run against a deployment."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugehouse.layers.quarantine import QUARANTINE_SCHEMA, start_quarantine
from gaugehouse.plans.medallion import Lake
from gaugehouse.schemas import GOLD
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.topics import message_stream
from gaugehouse.streaming.clean_stream import clean_readings, start_clean_stream
from gaugehouse.streaming.downtime import DowntimeAlerts
from gaugehouse.streaming.gold_stream import start_final_metrics
from gaugehouse.streaming.heavy_senders import senders_table, start_heavy_senders
from gaugehouse.streaming.latest_state import start_latest_state, state_table
from gaugehouse.streaming.layer_latency import LayerLatency
from gaugehouse.streaming.limit_alerts import LIMIT_ALERT, start_limit_alerts
from gaugehouse.streaming.malfunctions import malfunction_view
from gaugehouse.streaming.runner import StreamRun
from gaugehouse.streaming.sessions import ReportingSessions
from gaugehouse.streaming.sliding_metrics import sliding_metrics_view

Reader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class StreamingJobContext:
    """Sources, output path and run settings for a streaming job."""

    spark: SparkSession
    root: str
    lake: Lake
    source: str | None
    out: str
    run: StreamRun
    batch_limit: int | None = None
    batch_files: int | None = None
    folder_minutes: int = 60

    def messages(self) -> DataFrame:
        """Read the message topic as a stream."""
        if self.source is None:
            raise SystemExit("this job reads the message topic, so it needs --source")
        return message_stream(self.spark, self.source, self.batch_limit)

    def bronze(self) -> DataFrame:
        """Read the bronze layer as a stream."""
        return self.lake.bronze.stream(self.batch_files)

    def readings(self) -> DataFrame:
        """Read the silver layer as a stream."""
        return self.lake.silver.stream(self.batch_files)

    def sensor_states(self) -> ParquetTable:
        """Open the latest-state table. A new table is sized by the approximate sensor count in silver."""
        if (table := state_table(self.spark, self.out)).exists():
            return table
        (sensor_count,) = (
            self.lake.silver.read().agg(F.approx_count_distinct("sensor_id")).first()
        )
        return state_table(self.spark, self.out, sensor_count)

    def locations(self) -> DataFrame:
        """Read the deployment's locations table."""
        return snapshot.LOCATIONS.read(self.spark, self.root)


@dataclass(frozen=True)
class StreamingJob:
    """Callbacks to start a streaming job and read its current results from its output directory.

    A job with a watermark must process a backlog in a single batch, or it would drop much of it as late data.
    """

    start: Callable[[StreamingJobContext], StreamingQuery]
    read: Reader
    takes_capped_batches: bool = True


def _make_feed_reader(schema: StructType) -> Reader:
    return lambda spark, path: Feed(spark, path, schema).read()


def _make_table_reader(table_factory: Callable) -> Reader:
    return lambda spark, path: table_factory(spark, path).read()


STREAMING_JOBS = {
    "quarantine": StreamingJob(
        lambda ctx: start_quarantine(ctx.messages(), ctx.out, ctx.run),
        _make_feed_reader(QUARANTINE_SCHEMA),
    ),
    "clean-readings": StreamingJob(
        lambda ctx: start_clean_stream(
            ctx.messages(),
            clean_readings(ctx.spark, ctx.out, ctx.folder_minutes),
            ctx.run,
        ),
        _make_table_reader(clean_readings),
    ),
    "heavy-senders": StreamingJob(
        lambda ctx: start_heavy_senders(
            ctx.messages(), senders_table(ctx.spark, ctx.out), ctx.run
        ),
        _make_table_reader(senders_table),
    ),
    "final-metrics": StreamingJob(
        lambda ctx: start_final_metrics(
            ctx.readings(), Feed(ctx.spark, ctx.out, GOLD), ctx.run
        ),
        _make_feed_reader(GOLD),
        takes_capped_batches=False,
    ),
    "latest-state": StreamingJob(
        lambda ctx: start_latest_state(ctx.readings(), ctx.sensor_states(), ctx.run),
        _make_table_reader(state_table),
    ),
    "sliding-metrics": StreamingJob(
        lambda ctx: sliding_metrics_view(ctx.spark, ctx.out).start(
            ctx.readings(), ctx.run
        ),
        _make_table_reader(sliding_metrics_view),
    ),
    "sessions": StreamingJob(
        lambda ctx: ReportingSessions(ctx.spark, ctx.out).start(
            ctx.readings(), ctx.run
        ),
        _make_table_reader(ReportingSessions),
    ),
    "downtime": StreamingJob(
        lambda ctx: DowntimeAlerts(ctx.spark, ctx.out).start(ctx.readings(), ctx.run),
        _make_table_reader(DowntimeAlerts),
    ),
    "limits": StreamingJob(
        lambda ctx: start_limit_alerts(
            ctx.readings(), ctx.locations(), ctx.out, ctx.run
        ),
        _make_feed_reader(LIMIT_ALERT),
    ),
    "malfunctions": StreamingJob(
        lambda ctx: malfunction_view(ctx.spark, ctx.out).start(
            ctx.lake.letters.stream(), ctx.run
        ),
        _make_table_reader(malfunction_view),
    ),
    "latency": StreamingJob(
        lambda ctx: LayerLatency(ctx.spark, ctx.out).start(
            ctx.bronze(), ctx.readings(), ctx.run
        ),
        _make_table_reader(LayerLatency),
    ),
}
