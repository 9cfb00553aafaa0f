"""Quarantine corrupt messages with their raw payloads.

In bronze these messages have only null event columns, which is not enough to diagnose the failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions import json_text
from gaugehouse.schemas import BINARY, TIMESTAMP, INT, LONG, STRING, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.runner import StreamRun

QUARANTINE_SCHEMA = schema_of(
    msg_topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
    reason=STRING,
    msg_value=BINARY,
)


def find_corrupt_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose payload is not a single JSON object, with the first matching ``reason``."""
    payload = json_text.decode_utf8("msg_value")
    options = json_text.READ_OPTIONS | {"columnNameOfCorruptRecord": "complaint"}
    parsed_cleanly = F.from_json(payload, "complaint string", options)[
        "complaint"
    ].isNull()
    reason = (
        F.when(F.isnull("msg_value"), "tombstone")
        .when(payload.rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(payload.isNull(), "not_utf8")
        .when(~json_text.is_json(payload), "not_json")
        .otherwise("not_object")
    )
    corrupt = messages.filter(~json_text.is_json_object(payload, parsed_cleanly))
    return corrupt.withColumn("reason", reason).select(QUARANTINE_SCHEMA.fieldNames())


def start_quarantine(messages: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append the stream's corrupt messages to the quarantine feed at ``path``."""
    return run.to_feed(
        find_corrupt_messages(messages),
        Feed(messages.sparkSession, path, QUARANTINE_SCHEMA),
    )


def corrupt_payload_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's corrupt messages and return them with their raw payload and failure reason."""
    work_dir = scratch_folder(spark, "quarantine")
    messages = snapshot.MESSAGES.stream(spark, data_dir)
    start_quarantine(
        messages, work_dir / "corrupt", StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return Feed(spark, work_dir / "corrupt", QUARANTINE_SCHEMA).read()
