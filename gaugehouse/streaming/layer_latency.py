"""Track whether each valid bronze row reaches silver, and with what latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.instants import HOUR, MINUTE, seconds_between, shift_timestamp
from gaugehouse.functions.rules import BASIC_RULES, RuleSet
from gaugehouse.schemas import TIMESTAMP, READING_KEY, STRING, event_fields, schema_of
from gaugehouse.session import cached
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByPeriod, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.runner import Batch, StreamRun

_STORED_SCHEMA = schema_of(event_fields(*READING_KEY), _processed_at=TIMESTAMP)
_MATCH_SCHEMA = schema_of(
    event_fields(*READING_KEY), _ingested_at=TIMESTAMP, _processed_at=TIMESTAMP
)
_PENDING_SCHEMA = schema_of(_MATCH_SCHEMA, came_in=STRING, seen_in=STRING)


class LayerLatency:
    """Matches each valid bronze row to its silver row, if that was processed within ``max_latency``.

    A stream-stream join would not emit an unmatched row until the watermark passed it. Here the
    row appears immediately with a null latency and is updated when its silver row arrives. Matches
    are appended and never reprocessed, so a batch joins only its own rows and the pending rows in
    its ``period`` partitions against the silver rows with the same keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_latency: timedelta = 10 * MINUTE,
        period: timedelta = HOUR,
    ) -> None:
        self._patience = max_latency
        partitioning = ByPeriod("timestamp", period)
        self._stored = ParquetTable(
            spark,
            f"{path}/stored",
            Layout(_STORED_SCHEMA, partitioning, per_batch=True),
        )
        self._matches = ParquetTable(
            spark,
            f"{path}/matches",
            Layout(_MATCH_SCHEMA, partitioning, per_batch=True),
        )
        self._waiting = ParquetTable(
            spark, f"{path}/waiting", Layout(_PENDING_SCHEMA, partitioning)
        )

    def start(
        self,
        bronze: DataFrame,
        silver: DataFrame,
        run: StreamRun,
        rules: RuleSet = BASIC_RULES,
    ) -> StreamingQuery:
        """Consume both streams. ``rules`` should match the validation rules used to build silver."""
        self._matches.prepare()
        self._waiting.prepare()
        ingested_df = bronze.filter(rules.passes()).select(*READING_KEY, "_ingested_at")
        combined_df = ingested_df.unionByName(
            silver.select(_STORED_SCHEMA.names), allowMissingColumns=True
        )
        return run.to_handler(combined_df, self.update)

    def read(self) -> DataFrame:
        """Return every valid bronze row seen so far, with its latency if it has reached silver."""
        unmatched_df = (
            self._waiting.read()
            .filter(F.isnull("_processed_at"))
            .select(_MATCH_SCHEMA.names)
        )
        latency = seconds_between("_ingested_at", "_processed_at")
        return (
            self._matches.read()
            .union(unmatched_df)
            .withColumn("latency_seconds", latency)
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Match a micro-batch of bronze rows (with ``_ingested_at``) and silver rows (with ``_processed_at``).

        A pending row that gets matched stays in the pending table until a later batch, so that a
        retry sees the same input as the first attempt.
        """
        batch_label = F.lit(batch.label)
        is_processed = F.isnotnull("_processed_at")
        is_from_prior_batch = F.col("came_in") != batch_label
        with cached(batch_df):
            self._stored.write_batch(
                batch_df.filter(is_processed).select(_STORED_SCHEMA.names), batch.label
            )
            state_df = self._waiting.read_partitions_of(batch_df)
            pending_df = state_df.filter(
                is_from_prior_batch
                & (~is_processed | (F.col("seen_in") == batch_label))
            ).drop("seen_in")
            candidates = pending_df.unionByName(
                batch_df.filter(~is_processed).withColumn("came_in", batch_label)
            )
            with cached(self._matched(candidates.drop("_processed_at"))) as joined_df:
                self._matches.write_batch(
                    joined_df.filter(is_processed).select(_MATCH_SCHEMA.names),
                    batch.label,
                )
                new_state_df = joined_df.filter(
                    is_from_prior_batch | ~is_processed
                ).withColumn("seen_in", batch_label)
                self._waiting.revise_partitions(batch_df, lambda _: new_state_df)

    def _matched(self, ingested_df: DataFrame) -> DataFrame:
        silver = self._stored.read_around(ingested_df, same=READING_KEY).toDF(
            "stored_id", "stored_at", "_processed_at"
        )
        join_conditions = [
            F.col("sensor_id") == F.col("stored_id"),
            F.col("timestamp") == F.col("stored_at"),
            F.col("_processed_at").between(
                F.col("_ingested_at"), shift_timestamp("_ingested_at", self._patience)
            ),
        ]
        return ingested_df.join(silver, join_conditions, "left").drop(
            "stored_id", "stored_at"
        )


def stream_layer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and silver, and return the bronze-to-silver latency of each valid row."""
    work_dir = scratch_folder(spark, "latency")
    tracker = LayerLatency(spark, work_dir / "latency")
    bronze = snapshot.BRONZE.stream(spark, data_dir)
    silver = snapshot.SILVER.stream(spark, data_dir)
    tracker.start(bronze, silver, StreamRun(work_dir / "checkpoint")).awaitTermination()
    return tracker.read()
