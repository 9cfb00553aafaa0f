"""Always-on mode: run ingestion, cleaning and gold refreshes concurrently and continuously."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.instants import SECOND, period_start
from gaugehouse.functions.rules import BASIC_RULES, RuleSet
from gaugehouse.layers.bronze import start_ingestion
from gaugehouse.layers.silver import use_small_file_splits
from gaugehouse.plans.medallion import Lake
from gaugehouse.sources import snapshot
from gaugehouse.sources.lease import exclusive
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import evolve_schema
from gaugehouse.streaming.runner import Batch, StreamRun

log = logging.getLogger(__name__)

# Each micro-batch adds a file to its silver partition and lists it, so the partition interval must be short.
FOLDER_MINUTES = 2


@dataclass(frozen=True)
class Pace:
    """Throughput and maximum batch duration over a stage's recent non-empty micro-batches."""

    rows_per_second: float
    slowest_batch_seconds: float

    @classmethod
    def of(cls, query: StreamingQuery) -> "Pace":
        """Compute the metrics from a query's recent progress reports."""
        nonempty_batches = [
            progress for progress in query.recentProgress if progress.numInputRows
        ]
        batch_seconds = [progress.batchDuration / 1000 for progress in nonempty_batches]
        row_count = sum(progress.numInputRows for progress in nonempty_batches)
        return (
            cls(row_count / sum(batch_seconds), max(batch_seconds))
            if nonempty_batches
            else cls(0.0, 0.0)
        )


@contextmanager
def running(
    messages: DataFrame,
    lake: Lake,
    rules: RuleSet = BASIC_RULES,
    every: timedelta = SECOND / 2,
    refresh_every: timedelta = 30 * SECOND,
    merge_after: timedelta | None = None,
) -> Iterator[dict[str, StreamingQuery]]:
    """Run all stages while the context is open, and yield the ingestion and cleaning queries by name.

    The gold table is refreshed every ``refresh_every`` and on normal exit. Dashboards need not wait for
    a refresh: ``Lake.live_metrics`` includes a reading as soon as it is in silver. Checkpoints and the
    lease are shared with the scheduled run, so a deployment can switch between the two modes.

    If ``merge_after`` is set, cleaning pauses once per interval to compact silver partitions at least
    that old. A stream reading from silver would see their rows again, so this is off by default.
    """
    refresh_lock, stop_event, compacted_until = Lock(), Event(), None

    def clean_batch(batch_df: DataFrame, batch: Batch) -> None:
        nonlocal compacted_until
        lake.cleaning(rules).process(batch_df, batch)
        if (
            merge_after
            and (cutoff := period_start(datetime.now(UTC) - merge_after, merge_after))
            != compacted_until
        ):
            lake.silver.merge_small_files(compacted_until, cutoff)
            compacted_until = cutoff

    def refresh_gold(_: DataFrame, __: Batch) -> None:
        with refresh_lock:
            if not stop_event.is_set():
                lake.aggregate()

    def stop_refreshing(query: StreamingQuery) -> None:
        with refresh_lock:
            stop_event.set()
        query.stop()

    ticks_df = messages.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    stages = {
        "bronze": lambda run: start_ingestion(messages, lake.bronze, run),
        "silver": lambda run: run.to_handler(lake.bronze.stream(), clean_batch),
    }
    with exclusive(lake.progress):
        evolve_schema(lake.silver, lake.bronze.schema)
        with use_small_file_splits(lake.progress.spark), ExitStack() as stack:
            queries = {}
            for name, start_query in stages.items():
                queries[name] = start_query(StreamRun(lake.progress / name, every))
                stack.callback(queries[name].stop)
            refresh_run = StreamRun(lake.progress / "refreshes", refresh_every)
            stack.callback(
                stop_refreshing, refresh_run.to_handler(ticks_df, refresh_gold)
            )
            yield queries
        lake.aggregate()


def always_on_low_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the always-on mode until it has caught up with the topic; return the live metrics."""
    lake = Lake.under(spark, scratch_folder(spark, "always-on").path)
    with running(snapshot.MESSAGES.stream(spark, data_dir), lake) as queries:
        for name, query in queries.items():
            query.processAllAvailable()
            log.info("%s: %s", name, Pace.of(query))
    return lake.live_metrics().drop("_processed_at")
