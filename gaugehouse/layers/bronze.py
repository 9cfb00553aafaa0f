"""Bronze layer: one parsed row per topic message, with provenance columns and an ingestion timestamp.

Nothing is dropped or deduplicated here, so downstream layers can always be rebuilt.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugehouse.functions.instants import to_timestamp_column
from gaugehouse.operators.parsing import parse_payloads
from gaugehouse.schemas import (
    BRONZE,
    EVENT,
    EVENT_COLUMNS,
    MESSAGE_KEY,
    PROVENANCE_COLUMNS,
    event_schema_of,
)
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import Table
from gaugehouse.streaming.runner import Batch, StreamRun

_ATTEMPT_FILE = "last_attempt"


def to_bronze(
    messages: DataFrame,
    event_schema: StructType = EVENT,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Parse each message into a bronze row. Corrupt payloads produce null event columns."""
    return parse_payloads(messages, event_schema).select(
        *event_schema.fieldNames(),
        to_timestamp_column(ingested_at).alias("_ingested_at"),
        *(
            F.col(source).alias(target)
            for source, target in zip(MESSAGE_KEY, PROVENANCE_COLUMNS, strict=True)
        ),
    )


def start_ingestion(
    messages: DataFrame, bronze: Feed | Table, run: StreamRun
) -> StreamingQuery:
    """Append the message stream to bronze; a restart reads only new messages.

    Any additional event fields in the bronze schema are ingested too. A one-off run uses the same
    ingestion timestamp for all batches, so the ordering of duplicates does not depend on batch size.
    """
    run_timestamp = None if run.every else datetime.now(UTC)
    if isinstance(bronze, Feed):
        return run.to_feed(
            to_bronze(messages, event_schema_of(bronze.schema), run_timestamp), bronze
        )
    event_schema = event_schema_of(bronze.prepare().schema)
    checkpoint_dir = Folder(messages.sparkSession, run.checkpoint)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        last_label, _, first_attempt_at = (
            checkpoint_dir.read_text(_ATTEMPT_FILE) or ""
        ).partition(" ")
        if last_label != batch.label:
            ingested_at = run_timestamp or datetime.now(UTC)
            checkpoint_dir.write_text(
                _ATTEMPT_FILE, f"{batch.label} {ingested_at.isoformat()}"
            )
            bronze.append(to_bronze(batch_df, event_schema, ingested_at))
            return
        # On retry, reuse the first attempt's timestamp and append only the rows not yet written.
        ingested_at = datetime.fromisoformat(first_attempt_at)
        existing = bronze.read().filter(
            F.col("_ingested_at") == to_timestamp_column(ingested_at)
        )
        bronze.append(
            to_bronze(batch_df, event_schema, ingested_at)
            .select(existing.columns)
            .exceptAll(existing)
        )

    return run.to_handler(messages, append_batch)


def bronze_ingest(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Ingest the message topic into a new bronze feed and return its rows."""
    work_dir = scratch_folder(spark, "bronze")
    bronze = Feed(spark, work_dir / "bronze", BRONZE, file_format)
    messages = snapshot.MESSAGES.stream(spark, data_dir)
    start_ingestion(
        messages, bronze, StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return bronze.read().select(*EVENT_COLUMNS, *PROVENANCE_COLUMNS)
