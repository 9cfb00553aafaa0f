"""A drill that stops cleaning at its worst moment and counts what the layers hold afterwards.

Exactly-once results rest on how the storage commits files, so it is worth running on each new
file system or cluster before trusting it with real data.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions import json_text
from gaugehouse.layers.dead_letters import DEAD_LETTER_SCHEMA
from gaugehouse.layers.silver import use_small_file_splits
from gaugehouse.plans.medallion import Lake
from gaugehouse.schemas import MESSAGE, PROVENANCE_COLUMNS, READING_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.scratch import materialize, scratch_folder
from gaugehouse.streaming.runner import Batch, StreamRun


class PlannedStop(RuntimeError):
    """The failure that the drill provokes."""


def clean_with_injected_failure(lake: Lake) -> bool:
    """Clean one batch, but stop after its writes and before its progress is recorded; say if it did."""

    def write_then_stop(rows: DataFrame, batch: Batch) -> None:
        lake.cleaning().process(rows, batch)
        raise PlannedStop(f"the drill stops batch {batch.number} on purpose")

    run = StreamRun(lake.progress / "silver")
    try:
        with use_small_file_splits(lake.progress.spark):
            run.to_handler(lake.bronze.stream(), write_then_stop).awaitTermination()
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise
        return True
    return False


def layer_counts(lake: Lake) -> DataFrame:
    """Per layer, its rows and its distinct keys. They are equal if nothing was doubled."""

    def counted(layer: str, rows: DataFrame, key: list[str]) -> DataFrame:
        return rows.select(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.count_distinct(*key).alias("distinct_keys"),
        )

    body = F.from_json("msg_value", DEAD_LETTER_SCHEMA, json_text.READ_OPTIONS)
    letters = lake.letters.read().select(F.inline(F.array(body)))
    return (
        counted("bronze", lake.bronze.read(), PROVENANCE_COLUMNS)
        .unionByName(counted("silver", lake.silver.read(), READING_KEY))
        .unionByName(counted("dead_letter", letters, PROVENANCE_COLUMNS))
    )


def run_recovery_drill(messages: DataFrame, root: str) -> DataFrame:
    """Deliver ``messages`` in two halves to a new lake at ``root``, with a stop in the second."""
    spark = messages.sparkSession
    lake = Lake.under(spark, root)
    topic = Feed(spark, f"{root}/topic", MESSAGE)
    earlier, later = _split_at_offset_midpoint(messages)

    topic.append(earlier)
    lake.ingest(topic.stream())
    lake.clean()

    topic.append(later)
    lake.ingest(topic.stream())
    if not clean_with_injected_failure(lake) and not later.isEmpty():
        raise RuntimeError("cleaning was not stopped, so the drill proves nothing")
    lake.clean()
    return layer_counts(lake)


def restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash cleaning at its worst moment, restart it, and count each layer to prove nothing slipped."""
    return run_recovery_drill(
        snapshot.MESSAGES.read(spark, data_dir), scratch_folder(spark, "drill").path
    )


def _split_at_offset_midpoint(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each partition's messages up to the midpoint of its offsets, and the rest."""
    partition = ["msg_topic", "msg_partition"]
    least = F.min("msg_offset")
    greatest = F.max("msg_offset")
    midpoint = (least + F.shiftright(greatest - least, 1)).alias("midpoint")
    marked = messages.join(
        materialize(messages.groupBy(partition).agg(midpoint)), partition
    )
    is_early = F.col("msg_offset") <= F.col("midpoint")
    return marked.filter(is_early), marked.filter(~is_early)
