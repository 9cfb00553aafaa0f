"""Rebuild silver from bronze after a validation rule is corrected."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.instants import as_utc
from gaugehouse.functions.rules import BASIC_RULES, STRICT_RULES, RuleSet
from gaugehouse.layers.aged import get_retention_watermark
from gaugehouse.layers.dead_letters import FileDeadLetterQueue
from gaugehouse.layers.gold import rebuild_gold_since
from gaugehouse.layers.silver import CleaningJob
from gaugehouse.schemas import EVENT_COLUMNS
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import Table
from gaugehouse.streaming.runner import StreamRun

# Default start time for a trial replay on a snapshot.
_SNAPSHOT_SINCE = datetime(2025, 11, 1, 18, tzinfo=UTC)


def replay(
    bronze_df: DataFrame, cleaning_job: CleaningJob, since: datetime | None
) -> None:
    """Delete silver rows from ``since`` onward (all rows if None), then reprocess the whole bronze stream.

    Earlier rows are unchanged, and deleted rows that are no longer in bronze are not restored. The
    replay uses a fresh checkpoint, so the scheduled job is unaffected and an interrupted replay can
    simply be rerun. The next gold refresh picks up appended rows, but only ``rebuild_gold_since``
    also reflects deleted ones. Data before the retention watermark is append-only: readings that
    retention has purged remain counted and are not stored again.
    """
    lower_bounds = [
        as_utc(ts) for ts in (since, get_retention_watermark(cleaning_job.silver)) if ts
    ]
    cleaning_job.silver.delete_between(max(lower_bounds, default=None), None)
    run = StreamRun(scratch_folder(bronze_df.sparkSession, "replay") / "checkpoint")
    cleaning_job.follow(bronze_df, run)


def silver_reprocess(
    spark: SparkSession,
    data_dir: str,
    since: datetime = _SNAPSHOT_SINCE,
    lowest_pressure: float = 700.0,
) -> DataFrame:
    """Replay a copy of silver from ``since`` with a wider pressure range, and return it."""
    rules = BASIC_RULES.with_limits("pressure", low=lowest_pressure)
    return _replay_copy(spark, data_dir, rules, since).read().select(EVENT_COLUMNS)


def gold_reprocess(
    spark: SparkSession, data_dir: str, since: datetime = _SNAPSHOT_SINCE
) -> DataFrame:
    """Replay a copy of silver with the strict rules, then rebuild a copy of gold from ``since`` and return it."""
    gold = snapshot.GOLD.copy(spark, data_dir, scratch_folder(spark, "gold") / "gold")
    rebuild_gold_since(_replay_copy(spark, data_dir, STRICT_RULES, since), gold, since)
    return gold.read().drop("_processed_at")


def _replay_copy(
    spark: SparkSession, data_dir: str, rules: RuleSet, since: datetime
) -> Table:
    work_dir = scratch_folder(spark, "silver")
    silver = snapshot.SILVER.copy(spark, data_dir, work_dir / "silver")
    cleaning_job = CleaningJob(
        silver, FileDeadLetterQueue(spark, work_dir / "dead_letters"), rules
    )
    replay(snapshot.BRONZE.stream(spark, data_dir), cleaning_job, since)
    return silver
