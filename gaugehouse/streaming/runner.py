"""Start streaming queries with the configuration shared by all jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugehouse.session import PARQUET_SETTINGS, is_local_mode, scoped_settings
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.files import Folder

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On local disk, Spark's default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Batch:
    """Micro-batch identifier. It is stable across retries but changes with a new checkpoint."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        return f"{self.stream_id}-{self.number}"


BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger configuration for a streaming query.

    If ``every`` is None, the query processes all available data and stops. Otherwise it keeps
    running and triggers a micro-batch at that interval.
    """

    checkpoint: str
    every: timedelta | None = None

    def to_feed(self, stream_df: DataFrame, feed: Feed) -> StreamingQuery:
        """Append the stream to a feed with exactly-once semantics."""
        return self._start(stream_df.sparkSession, feed.writer(stream_df))

    def to_handler(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler``. The last batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, Batch(stream_id, batch_id))

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return self._start(stream_df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            interval_ms = self.every // timedelta(milliseconds=1)
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        defaults = _STATE_DEFAULTS | (
            _LOCAL_DISK_DEFAULTS if Folder(spark, self.checkpoint).is_local else {}
        )
        if is_local_mode(spark):
            # State partitions are never coalesced, and the default of 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        # A query clones the session on start, so it retains these settings after the block exits.
        with scoped_settings(spark, PARQUET_SETTINGS | missing_settings):
            return writer.option("checkpointLocation", self.checkpoint).start()
