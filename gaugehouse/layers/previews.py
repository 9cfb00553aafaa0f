"""Dry runs that preview each pipeline step, from the topic to gold, against a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.rules import BASIC_RULES, STRICT_RULES
from gaugehouse.layers import dead_letters, gold, metrics, silver
from gaugehouse.operators.dedup import first_per_key
from gaugehouse.operators.joins import upsert_rows
from gaugehouse.operators.parsing import parse_payloads
from gaugehouse.schemas import EVENT_COLUMNS, GOLD_KEY, MESSAGE_KEY, READING_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import SILVER_LAYOUT


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position in the topic and the event parsed from its payload."""
    messages = snapshot.MESSAGES.read(spark, data_dir)
    return parse_payloads(messages).select(*MESSAGE_KEY, *EVENT_COLUMNS)


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that pass the basic rules."""
    return snapshot.BRONZE.read(spark, data_dir).filter(BASIC_RULES.passes())


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that fail the basic rules, with rejection reasons."""
    return dead_letters.rejected(snapshot.BRONZE.read(spark, data_dir), BASIC_RULES)


def contract_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that fail the strict rules, with rejection reasons."""
    return dead_letters.rejected(snapshot.BRONZE.read(spark, data_dir), STRICT_RULES)


def dead_letter_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter key and JSON payload for each invalid bronze row."""
    return dead_letters.to_dead_letters(invalid_rows(spark, data_dir))


def dedup_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid bronze readings, keeping the earliest arrival per key."""
    return first_per_key(valid_rows(spark, data_dir), READING_KEY, silver.ARRIVAL_ORDER)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reading keys of the valid bronze rows."""
    return valid_rows(spark, data_dir).select(READING_KEY).distinct()


def dedup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication key string for each distinct valid reading."""
    return distinct_keys(spark, data_dir).withColumn(
        "_dedup_key", silver.format_reading_key()
    )


def new_only_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival of each valid bronze reading that is not yet in silver."""
    valid_readings = valid_rows(spark, data_dir)
    return silver.new_readings(
        valid_readings,
        snapshot.SILVER.open(spark, data_dir).read_around(valid_readings),
    )


def silver_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cleaning would append to silver, without ``_processed_at``."""
    return silver.to_silver(new_only_anti(spark, data_dir)).drop("_processed_at")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current contents of silver."""
    return snapshot.SILVER.read(spark, data_dir)


def day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and event time range of each daily silver partition."""
    with_event_day = table_scan(spark, data_dir).withColumns(
        SILVER_LAYOUT.partitions.values()
    )
    return with_event_day.groupBy("event_day").agg(
        F.count("*").alias("row_count"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's silver readings, in total and by status."""
    return (
        table_scan(spark, data_dir).groupBy("sensor_id").agg(*metrics.status_metrics())
    )


def gold_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all of silver into one-minute metrics."""
    return gold.aggregate_readings(table_scan(spark, data_dir))


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold as it would be after upserting silver's one-minute metrics."""
    existing = snapshot.GOLD.read(spark, data_dir).drop("_processed_at")
    return upsert_rows(existing, gold_1min(spark, data_dir), GOLD_KEY)
