"""Kafka topic audits: missing or duplicate offsets, and throughput per partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import MINUTE, SECOND, floor_timestamp
from gaugehouse.functions.numbers import sum_where
from gaugehouse.operators.series import before, offset_slice, with_running_aggregates
from gaugehouse.schemas import MESSAGE_KEY, PROVENANCE_COLUMNS
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize

_PARTITION_KEY = ["msg_topic", "msg_partition"]


def reconcile_partition_offsets(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Count bronze's ``repeated``, ``missing`` and not yet ingested (``waiting``) offsets per partition.

    Distinct offsets are counted with 64-bit bitmaps to reduce the shuffle size.
    """
    offset = F.col("msg_offset")
    offset_bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    ingested = materialize(
        bronze.select(PROVENANCE_COLUMNS)
        .dropna()
        .toDF(*MESSAGE_KEY)
        .groupBy(*_PARTITION_KEY, F.shiftright(offset, 6))
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count("*").alias("row_count"),
            F.bit_count(F.bit_or(offset_bitmask)).alias("present"),
        )
        .groupBy(_PARTITION_KEY)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("row_count").alias("row_count"),
            F.sum("present").alias("present"),
        )
    )
    first_offset = F.col("first_offset")
    last_offset = F.col("last_offset")
    distinct_count = F.col("present")
    backlog = (
        messages.join(ingested, _PARTITION_KEY, "left")
        .groupBy(_PARTITION_KEY)
        .agg(F.count_if(last_offset.isNull() | (offset > last_offset)).alias("waiting"))
    )
    return ingested.join(backlog, _PARTITION_KEY, "full").select(
        *_PARTITION_KEY,
        first_offset,
        last_offset,
        F.zeroifnull("row_count").alias("row_count"),
        F.zeroifnull(F.col("row_count") - distinct_count).alias("repeated"),
        F.zeroifnull(last_offset - first_offset - distinct_count + 1).alias("missing"),
        F.zeroifnull("waiting").alias("waiting"),
    )


def find_offset_gaps(bronze: DataFrame) -> DataFrame:
    """Return each range of missing offsets between two ingested ones, and when it became detectable."""
    partition_keys = ["_kafka_topic", "_kafka_partition"]
    offset = F.col("_kafka_offset")
    offsets = (
        bronze.dropna(subset=PROVENANCE_COLUMNS)
        .groupBy(PROVENANCE_COLUMNS)
        .agg(F.min("_ingested_at").alias("noticed_at"))
    )
    with_previous = with_running_aggregates(
        offsets,
        partition_keys,
        ["_kafka_offset"],
        offset_slice(offset),
        previous=before(F.max, offset),
    )
    gaps = with_previous.select(
        *partition_keys,
        (F.col("previous") + 1).alias("gap_first"),
        (offset - 1).alias("gap_last"),
        (offset - F.col("previous") - 1).alias("missing"),
        "noticed_at",
    )
    return gaps.filter(F.col("missing") > 0)


def compute_partition_throughput(messages: DataFrame) -> DataFrame:
    """Compute message volume, peak rate per second and key skew per topic partition and minute."""
    minute_keys = [*_PARTITION_KEY, "minute_start"]
    is_second_group = F.isnotnull("second")
    is_key_group = F.isnotnull("msg_key")
    return (
        messages.select(
            *_PARTITION_KEY,
            floor_timestamp("msg_time", MINUTE).alias("minute_start"),
            floor_timestamp("msg_time", SECOND).alias("second"),
            "msg_key",
            F.zeroifnull(F.length("msg_value")).alias("bytes"),
        )
        .groupingSets(
            [[*minute_keys, "second"], [*minute_keys, "msg_key"]],
            *minute_keys,
            "second",
            "msg_key",
        )
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("bytes"))
        .groupBy(minute_keys)
        .agg(
            sum_where("messages", is_second_group).alias("messages"),
            sum_where("bytes", is_second_group).alias("payload_bytes"),
            F.max(F.when(is_second_group, F.col("messages"))).alias("peak_per_second"),
            F.count_if(is_key_group).alias("distinct_keys"),
            F.max(F.when(is_key_group, F.col("messages")).otherwise(0)).alias(
                "top_key_messages"
            ),
        )
    )


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with each topic partition, counting duplicate, missing and pending offsets."""
    bronze = snapshot.BRONZE.read(spark, data_dir)
    return reconcile_partition_offsets(bronze, snapshot.MESSAGES.read(spark, data_dir))


def offset_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in bronze's offsets, which ingestion skips without failing."""
    return find_offset_gaps(snapshot.BRONZE.read(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's throughput per minute, and how much of it comes from the hottest key."""
    return compute_partition_throughput(snapshot.MESSAGES.read(spark, data_dir))
