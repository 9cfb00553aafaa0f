"""Stream validated, deduplicated readings directly from the topic without reading silver."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.instants import DAY, shift_timestamp
from gaugehouse.functions.rules import BASIC_RULES, RuleSet
from gaugehouse.layers.silver import new_readings
from gaugehouse.operators.dedup import first_per_key
from gaugehouse.operators.parsing import parse_payloads
from gaugehouse.operators.scalars import collect_timestamp_literal
from gaugehouse.schemas import EVENT, EVENT_COLUMNS, TIMESTAMP, READING_KEY, schema_of
from gaugehouse.session import cached
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.runner import Batch, StreamRun

TOPIC_RETENTION = 7 * DAY
DELIVERED_READING = schema_of(EVENT, msg_time=TIMESTAMP)
_ARRIVAL_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def clean_readings(
    spark: SparkSession, path: str, folder_minutes: int = 60
) -> ParquetTable:
    """Open the clean stream's output table at ``path``. It is append-only so consumers can stream from it."""
    return ParquetTable(
        spark, path, Layout(DELIVERED_READING, ByDay("timestamp", folder_minutes))
    )


def start_clean_stream(
    messages: DataFrame,
    output: ParquetTable,
    run: StreamRun,
    rules: RuleSet = BASIC_RULES,
    retention: timedelta = TOPIC_RETENTION,
) -> StreamingQuery:
    """Append valid, deduplicated readings from the message stream to ``output``.

    The output table is the only deduplication state: a reading is skipped only if it is already
    stored, so clock skew can never drop its first occurrence. Stored rows that arrived more than
    ``retention`` before the batch's earliest message are not checked.
    """
    output.prepare()

    def append_new_readings(batch_df: DataFrame, _: Batch) -> None:
        with cached(batch_df):
            cutoff = shift_timestamp(
                collect_timestamp_literal(batch_df, F.min("msg_time")), -retention
            )
            stored_df = output.read_around(batch_df, same=READING_KEY).filter(
                F.col("msg_time") >= cutoff
            )
            output.append(
                new_readings(batch_df, stored_df, _ARRIVAL_ORDER).select(
                    DELIVERED_READING.names
                )
            )

    valid_df = parse_payloads(messages).filter(rules.passes())
    return run.to_handler(
        valid_df.select(*EVENT_COLUMNS, *_ARRIVAL_ORDER), append_new_readings
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table and return the valid, deduplicated readings."""
    work_dir = scratch_folder(spark, "clean-stream")
    messages = snapshot.MESSAGES.stream(spark, data_dir)
    output = clean_readings(spark, work_dir / "readings")
    start_clean_stream(
        messages, output, StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    # Duplicates that arrive after the retention period are written again, so deduplicate on read.
    return first_per_key(output.read(), READING_KEY, ["msg_time"]).select(EVENT_COLUMNS)
