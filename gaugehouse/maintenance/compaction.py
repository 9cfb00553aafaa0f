"""Compact the small files from many ingestion runs into the day-partitioned bronze table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.instants import to_utc_date, in_time_range
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.layouts import BRONZE_LAYOUT
from gaugehouse.sources.tables import Table, open_table, evolve_schema


def compact(feed: Feed, address: str, since: datetime | None = None) -> Table:
    """Write a bronze feed's rows, unchanged, to a few large files per day in the table at ``address``.

    Rows are upserted by ingestion run, so compaction is idempotent and runs that are no longer in
    the feed remain in the table. If ``since`` is set, only runs ingested at or after it are read,
    and only the day partitions of their readings are written.
    """
    table = open_table(feed.spark, address, BRONZE_LAYOUT)
    evolve_schema(table, feed.schema)
    table.upsert(
        feed.read()
        .filter(in_time_range("_ingested_at", since, None))
        .select(feed.schema.names)
    )
    return table


def compute_daily_totals(bronze: DataFrame) -> DataFrame:
    """Compute daily totals to verify that a rewrite preserved rows, duplicates, NaNs and microseconds."""
    distinct_rows = bronze.groupBy(bronze.columns).agg(F.count("*").alias("copies"))
    return distinct_rows.groupBy(to_utc_date("timestamp").alias("event_day")).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(F.isnan("temperature"), F.col("copies")).otherwise(0)).alias(
            "nan_temperatures"
        ),
        F.max("timestamp").alias("last_at"),
    )
