"""A maintenance drill that runs retention, late-arriving data and a full replay against the same tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import in_time_range
from gaugehouse.maintenance.retention import (
    ARCHIVE_LAYOUT,
    archive_expired_readings,
    read_hourly_history,
)
from gaugehouse.plans.medallion import Lake
from gaugehouse.plans.replay import replay
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import open_table


def retention_replay_cycle(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2025, 11, 2, 9, tzinfo=UTC),
    cutoff: datetime = datetime(2025, 11, 2, 6, tzinfo=UTC),
) -> DataFrame:
    """Archive, ingest late readings, replay and archive again; return gold and both tiers of hourly history.

    Bronze rows ingested before ``split_at`` are processed first. The rest follow once readings older
    than ``cutoff`` have been archived. Every reading ends up counted once in gold, and once in either
    the archive or silver.
    """
    work_dir = scratch_folder(spark, "upkeep")
    bronze = snapshot.BRONZE.read(spark, data_dir)
    lake = Lake.under(spark, work_dir.path)
    archive = open_table(spark, work_dir / "archive", ARCHIVE_LAYOUT)

    def process_batch(since: datetime | None, until: datetime | None) -> None:
        lake.bronze.append(bronze.filter(in_time_range("_ingested_at", since, until)))
        lake.clean()
        lake.aggregate()

    process_batch(None, split_at)
    archive_expired_readings(lake.silver, archive, cutoff)
    process_batch(split_at, None)
    replay(lake.bronze.stream(), lake.cleaning(), since=None)
    lake.aggregate()
    archive_expired_readings(lake.silver, archive, cutoff)

    hourly_metrics = read_hourly_history(
        lake.silver.read(), archive.read()
    ).withColumnRenamed("hour_start", "period_start")
    minute_metrics = lake.gold.read().select(
        F.lit("gold").alias("tier"),
        F.col("window_start").alias("period_start"),
        *(
            "sensor_id",
            "location",
            "event_count",
            "avg_temperature",
            "min_temperature",
            "max_temperature",
        ),
    )
    return minute_metrics.unionByName(hourly_metrics, allowMissingColumns=True)
