"""Dead-letter queues: rejected bronze rows published as JSON messages for inspection or repair."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from gaugehouse.functions import json_text
from gaugehouse.functions.rules import BASIC_RULES, RuleSet
from gaugehouse.operators.parsing import parse_payloads
from gaugehouse.schemas import (
    BRONZE,
    DEAD_LETTER,
    EVENT_COLUMNS,
    PROVENANCE_COLUMNS,
    STRING,
    event_fields,
    schema_of,
)
from gaugehouse.session import PARQUET_SETTINGS, scoped_settings
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.topics import KAFKA_SCHEME, KafkaTopic, as_letters
from gaugehouse.streaming.runner import Batch, StreamRun

DEAD_LETTER_SCHEMA = schema_of(BRONZE, reasons=ArrayType(STRING))
DEAD_LETTER_ORDER = ["msg_time", "msg_partition", "msg_offset"]
_LAST_BATCHES_FILE = "_last_batches.json"


@dataclass(frozen=True)
class FileDeadLetterQueue:
    """A file-backed dead-letter queue with a topic-style schema and one ``msg_partition`` per batch.

    Each micro-batch writes to its own directory, which a retry overwrites, so writes are idempotent.
    """

    spark: SparkSession
    path: str

    def publish(self, dead_letters: DataFrame, batch: Batch) -> None:
        """Write a batch of dead letters, overwriting the output of any previous attempt."""
        # Assign offsets after the shuffle so they stay unique even if tasks are retried.
        messages = (
            dead_letters.select("value")
            .hint("rebalance")
            .select(
                F.monotonically_increasing_id().alias("msg_offset"),
                F.lit(self._partition_of(batch)).cast("int").alias("msg_partition"),
                F.current_timestamp().alias("msg_time"),
                F.col("value").alias("msg_value"),
                F.lit(batch.label).alias("batch"),
            )
        )
        writer = messages.write.option("partitionOverwriteMode", "dynamic")
        with scoped_settings(dead_letters.sparkSession, PARQUET_SETTINGS):
            writer.parquet(self.path, "overwrite", "batch", compression="snappy")

    def read(self) -> DataFrame:
        """Read all dead letters written so far."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream existing and future dead letters."""
        return self._load(self.spark.readStream)

    def _partition_of(self, batch: Batch) -> int:
        """Return the batch's partition number: reused on retry, otherwise new and unique across all streams."""
        folder = Folder(self.spark, self.path)
        last_batches = json.loads(folder.read_text(_LAST_BATCHES_FILE) or "{}")
        if last_batches.get(batch.stream_id, {}).get("batch") != batch.number:
            used_partitions = [entry["partition"] for entry in last_batches.values()]
            if not used_partitions and folder.find("[!_.]*"):
                used_partitions = [
                    self.read().agg(F.max("msg_partition")).first()[0] or 0
                ]
            last_batches[batch.stream_id] = {
                "batch": batch.number,
                "partition": max(used_partitions, default=-1) + 1,
            }
            folder.write_text(_LAST_BATCHES_FILE, json.dumps(last_batches))
        return last_batches[batch.stream_id]["partition"]

    def _load(self, reader) -> DataFrame:
        Folder(self.spark, self.path).create()
        return reader.schema(DEAD_LETTER).parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaDeadLetterQueue:
    """A dead-letter queue backed by a Kafka topic.

    Spark's Kafka sink is not transactional, so a retried batch is sent again. Only these duplicates
    share both key and value, which lets ``read`` deduplicate them.
    """

    spark: SparkSession
    topic: KafkaTopic

    def publish(self, dead_letters: DataFrame, batch: Batch) -> None:
        """Send a batch of dead letters with at-least-once delivery."""
        counts = dead_letters.groupBy("key", "value").count()
        numbered = counts.withColumn("repeat", F.explode(F.sequence(F.lit(1), "count")))
        self.topic.send(
            numbered.select(
                F.concat_ws("/", "key", F.lit(batch.label), "repeat").alias("key"),
                "value",
            )
        )

    def read(self) -> DataFrame:
        """Read all dead letters that the topic still retains."""
        return as_letters(self.topic.read(self.spark))

    def stream(self) -> DataFrame:
        """Stream retained and future dead letters."""
        return as_letters(self.topic.stream(self.spark))


DeadLetterQueue = FileDeadLetterQueue | KafkaDeadLetterQueue


def open_dead_letter_queue(spark: SparkSession, address: str) -> DeadLetterQueue:
    """Open the dead-letter queue at a ``kafka://`` address or a directory path."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaDeadLetterQueue(spark, KafkaTopic.at(address))
    return FileDeadLetterQueue(spark, address)


def rejected(df: DataFrame, rules: RuleSet = BASIC_RULES) -> DataFrame:
    """Return the rows that fail validation, with ``reasons`` listing the failing columns in rule order."""
    return df.filter(~rules.passes()).withColumn("reasons", rules.reasons())


def to_dead_letters(rejected_rows: DataFrame) -> DataFrame:
    """Serialise rejected bronze rows to a provenance ``key`` and a lossless JSON ``value``."""
    return rejected_rows.select(
        F.concat_ws("/", *PROVENANCE_COLUMNS).alias("key"),
        F.to_json(F.struct("*"), json_text.WRITE_OPTIONS).alias("value"),
    )


def parse_dead_letters(dead_letters: DataFrame, *columns: str) -> DataFrame:
    """Add the given event columns (default: all), parsed from each payload. Unparseable values are null."""
    return parse_payloads(dead_letters, event_fields(*columns or EVENT_COLUMNS))


def start_dead_letter_publishing(
    bronze: DataFrame,
    dlq: DeadLetterQueue,
    run: StreamRun,
    rules: RuleSet = BASIC_RULES,
) -> StreamingQuery:
    """Publish the invalid rows of a bronze stream to the dead-letter queue, without writing silver."""

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        dlq.publish(to_dead_letters(batch_df), batch)

    return run.to_handler(rejected(bronze, rules), publish_batch)


def dead_letter_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every invalid bronze row with its rejection reasons and return the parsed dead letters."""
    work_dir = scratch_folder(spark, "letters")
    dlq = FileDeadLetterQueue(spark, work_dir / "dead_letters")
    bronze = snapshot.BRONZE.stream(spark, data_dir)
    start_dead_letter_publishing(
        bronze, dlq, StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    payload = F.from_json("msg_value", DEAD_LETTER_SCHEMA, json_text.READ_OPTIONS)
    parsed = dlq.read().select(F.inline(F.array(payload)))
    return parsed.select(*EVENT_COLUMNS, "_ingested_at", *PROVENANCE_COLUMNS, "reasons")
