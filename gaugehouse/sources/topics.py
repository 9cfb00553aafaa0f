"""Message topics backed by Kafka or by a directory of Parquet files with the same columns.

Kafka requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.dedup import first_per_key
from gaugehouse.schemas import DEAD_LETTER, MESSAGE
from gaugehouse.sources.feeds import Feed

KAFKA_SCHEME = "kafka://"

# Maps each message column to the corresponding column in Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "msg_topic": "topic",
    "msg_time": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and its bootstrap servers."""

    servers: str
    name: str

    @classmethod
    def at(cls, address: str) -> "KafkaTopic":
        """Parse a topic address of the form ``kafka://host:port[,host:port]/name``."""
        servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not (address.startswith(KAFKA_SCHEME) and servers and name):
            raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {address!r}")
        return cls(servers, name)

    def read_options(
        self, min_partitions: int, max_messages_per_batch: int | None
    ) -> dict[str, str]:
        """Return source options that start at the earliest offset and skip offsets lost to retention.

        ``minPartitions`` splits a large partition into offset ranges across multiple tasks.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(min_partitions),
        }
        if max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(max_messages_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options for this topic."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        options = self.read_options(spark.sparkContext.defaultParallelism, None)
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def stream(
        self, spark: SparkSession, max_messages_per_batch: int | None = None
    ) -> DataFrame:
        """Stream messages, starting from the earliest retained offset."""
        options = self.read_options(
            spark.sparkContext.defaultParallelism, max_messages_per_batch
        )
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def send(self, records: DataFrame) -> None:
        """Publish ``key``/``value`` records with at-least-once delivery."""
        records.write.save(format="kafka", mode="append", **self.write_options())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to this library's message schema."""
    return records.select(
        *(
            F.col(kafka_col).alias(message_col)
            for message_col, kafka_col in _KAFKA_COLUMNS.items()
        )
    )


def as_letters(messages: DataFrame) -> DataFrame:
    """Convert messages from a dead-letter topic to the dead-letter schema.

    A record resent by a retry has the same key. Batch reads keep only the first occurrence;
    streaming reads are not deduplicated.
    """
    dead_letters = messages.withColumn("msg_value", F.col("msg_value").cast("string"))
    if not dead_letters.isStreaming:
        offset_cols = ["msg_partition", "msg_offset"]
        keyed_df = dead_letters.withColumn(
            "_keyless", F.when(F.isnull("msg_key"), F.struct(*offset_cols))
        )
        dead_letters = first_per_key(
            keyed_df, ["msg_key", "msg_value", "_keyless"], offset_cols
        )
    return dead_letters.select(DEAD_LETTER.names)


def message_stream(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream messages from a ``kafka://`` address or a directory.

    ``batch_limit`` caps the micro-batch size, in messages for Kafka and in files for a directory.
    Any excess is deferred to the next batch. Messages that expire before they are read are
    skipped and appear as gaps in the offsets.
    """
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic.at(address).stream(spark, batch_limit)
    return Feed(spark, address, MESSAGE).stream(batch_limit, ignoreMissingFiles="true")
