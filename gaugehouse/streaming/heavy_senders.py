"""Detect heavy-hitter message keys with memory usage independent of key cardinality."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.schemas import BINARY, LONG, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByHash, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.runner import StreamRun

HEAVY_SENDER = schema_of(msg_key=BINARY, messages=LONG, total_messages=LONG)


def senders_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the heavy senders table at ``path``."""
    return ParquetTable(
        spark, path, Layout(HEAVY_SENDER, ByHash(["msg_key"], buckets=1))
    )


def heavy_senders(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the keys with at least ``min_share`` of all keyed messages, and possibly some just below it.

    Each task builds a frequent-items sketch, and only the sketches are merged. The sketch is sized
    to keep the estimation error below ``min_share / 4`` of the total count.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(15 / min_share)
    top_keys = F.call_function(
        "approx_top_k", F.hex("msg_key"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        messages.filter(F.isnotnull("msg_key"))
        .agg(top_keys.alias("top"), F.count("*").alias("total_messages"))
        .select(F.inline("top"), "total_messages")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_messages"))
        .select(
            F.unhex("item").alias("msg_key"),
            F.col("count").alias("messages"),
            "total_messages",
        )
    )


def start_heavy_senders(
    messages: DataFrame, table: ParquetTable, run: StreamRun, min_share: float = 0.01
) -> StreamingQuery:
    """Overwrite ``table`` with the cumulative heavy senders on each batch. State is one sketch and one count."""
    table.prepare()
    senders = heavy_senders(messages, min_share)
    return run.to_handler(
        senders, lambda batch_df, _: table.replace_all(batch_df), output_mode="complete"
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the keys that account for roughly 1% or more of its keyed messages."""
    work_dir = scratch_folder(spark, "senders")
    table = senders_table(spark, work_dir / "senders")
    messages = snapshot.MESSAGES.stream(spark, data_dir)
    start_heavy_senders(
        messages, table, StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return table.read()
