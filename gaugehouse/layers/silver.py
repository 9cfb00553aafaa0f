"""Silver layer: validated, deduplicated readings. Rows are immutable once written."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.instants import to_timestamp_column, format_utc_timestamp
from gaugehouse.functions.rules import BASIC_RULES, RuleSet
from gaugehouse.layers.aged import aged_keys
from gaugehouse.layers.dead_letters import (
    DeadLetterQueue,
    FileDeadLetterQueue,
    rejected,
    to_dead_letters,
)
from gaugehouse.operators.dedup import first_per_key
from gaugehouse.schemas import EVENT_COLUMNS, READING_KEY, event_schema_of
from gaugehouse.session import SPLIT_BYTES, cached, scoped_settings, task_count_for_rows
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import Table, evolve_schema
from gaugehouse.streaming.runner import Batch, StreamRun

log = logging.getLogger(__name__)

# Deduplication keeps the first row for each reading in this order.
ARRIVAL_ORDER = ["_ingested_at", "_kafka_partition", "_kafka_offset"]


def format_reading_key() -> Column:
    """Format a reading's composite key as a string. Joins use the two key columns directly."""
    return F.concat_ws("|", "sensor_id", format_utc_timestamp("timestamp"))


def new_readings(
    valid_df: DataFrame,
    history_df: DataFrame,
    order_by: Sequence[str] = tuple(ARRIVAL_ORDER),
) -> DataFrame:
    """Return the first occurrence of each valid reading that is not in ``history_df``.

    Deduplication runs before the anti join, so a heavily duplicated key contributes only one row to it.
    """
    # Spark sorts by these columns, which is fastest with the high-cardinality column first.
    key_columns = ["timestamp", "sensor_id"]
    return (
        first_per_key(valid_df, key_columns, order_by)
        .join(history_df, key_columns, "left_anti")
        .select(valid_df.columns)
    )


def to_silver(
    readings_df: DataFrame,
    processed_at: datetime | None = None,
    event_columns: Sequence[str] = tuple(EVENT_COLUMNS),
) -> DataFrame:
    """Project readings to the silver schema. ``processed_at`` defaults to the current time."""
    return readings_df.select(
        *event_columns,
        to_timestamp_column(processed_at).alias("_processed_at"),
        format_reading_key().alias("_dedup_key"),
    )


def append_new_readings(
    valid_df: DataFrame,
    silver: Table,
    order_by: Sequence[str],
    processed_at: datetime | None = None,
) -> None:
    """Idempotently append the readings in ``valid_df`` that have never been written to silver.

    The timestamp is part of the reading key, so only nearby time ranges are scanned for duplicates.
    """
    history_df = silver.prepare().read_around(valid_df, same=READING_KEY)
    common_columns = [
        name
        for name in event_schema_of(history_df.schema).fieldNames()
        if name in valid_df.columns
    ]
    if aged_key_table := aged_keys(silver):
        history_df = history_df.select(READING_KEY).union(
            aged_key_table.read_around(valid_df, same=READING_KEY)
        )
    processing_time = processed_at or datetime.now(UTC)
    new_df = to_silver(
        new_readings(valid_df, history_df, order_by), processing_time, common_columns
    )
    silver.append(
        new_df,
        among=valid_df.withColumn(
            "_processed_at", to_timestamp_column(processing_time)
        ),
    )


def read_rows_processed_at(table: Table, processed_at: datetime) -> DataFrame:
    """Read the rows written by the run with the given ``processed_at`` timestamp."""
    return table.read_processed_since(processed_at).filter(
        F.col("_processed_at") == to_timestamp_column(processed_at)
    )


def use_small_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the file split size so the cleaning job can cache and sort each partition.

    Decoded rows are several times larger than their files, so Spark's default splits are too large. Keep
    the context open until the stream ends: a file source reads the caller's session config for every batch.
    """
    split_bytes = SPLIT_BYTES.get(spark)
    # Scale down the file open cost too, or many small files would cause the large ones to be packed into one task.
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 32,
    }
    return scoped_settings(spark, settings)


@dataclass(frozen=True)
class CleaningJob:
    """Streaming job that routes bronze rows to silver or the dead-letter queue.

    Both writes are idempotent, so an interruption at any point causes no data loss or duplicates.
    """

    silver: Table
    letters: DeadLetterQueue
    rules: RuleSet = BASIC_RULES
    processed_at: datetime | None = None

    def start(self, bronze_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Add any new bronze measurement columns to the silver schema, then start the streaming query."""
        evolve_schema(self.silver, bronze_df.schema)
        return run.to_handler(bronze_df, self.process)

    def follow(self, bronze_df: DataFrame, run: StreamRun) -> None:
        """Start the job and await termination. Input per task stays small regardless of backlog size."""
        with use_small_file_splits(bronze_df.sparkSession):
            self.start(bronze_df, run).awaitTermination()

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Route one micro-batch of bronze rows, skipping the write for any sink that receives no rows."""
        spark = batch_df.sparkSession
        is_valid = self.rules.passes()
        with cached(batch_df):
            valid_count, invalid_count = batch_df.agg(
                F.count_if(is_valid), F.count_if(~is_valid)
            ).first()
            if invalid_count:
                self.letters.publish(
                    to_dead_letters(rejected(batch_df, self.rules)), batch
                )
            if valid_count:
                # A stream keeps its initial shuffle partition count regardless of backlog size.
                num_partitions = max(
                    int(spark.conf.get("spark.sql.shuffle.partitions")),
                    task_count_for_rows(spark, valid_count),
                )
                with scoped_settings(
                    spark, {"spark.sql.shuffle.partitions": num_partitions}
                ):
                    append_new_readings(
                        batch_df.filter(is_valid),
                        self.silver,
                        ARRIVAL_ORDER,
                        self.processed_at,
                    )
        log.info(
            "batch %d: %d valid and %d invalid rows",
            batch.number,
            valid_count,
            invalid_count,
        )


def silver_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze into a copy of the silver table and return the newly appended readings."""
    work_dir = scratch_folder(spark, "silver")
    now = datetime.now(UTC)
    silver = snapshot.SILVER.copy(spark, data_dir, work_dir / "silver")
    job = CleaningJob(
        silver, FileDeadLetterQueue(spark, work_dir / "dead_letters"), processed_at=now
    )
    bronze_df = snapshot.BRONZE.stream(spark, data_dir)
    job.follow(bronze_df, StreamRun(work_dir / "checkpoint"))
    return read_rows_processed_at(silver, now).drop("_processed_at")
