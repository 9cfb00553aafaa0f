"""Gold layer: metrics per time window, sensor and location. Late-arriving readings are always included."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.functions.instants import (
    EPOCH,
    HOUR,
    MICROSECOND,
    MINUTE,
    as_utc,
    floor_timestamp,
    to_timestamp_column,
    to_micros,
    periods_since_epoch,
    period_start,
    shift_timestamp,
    in_time_range,
)
from gaugehouse.functions.numbers import sum_where
from gaugehouse.layers.aged import aged_minutes, filter_unsummarised
from gaugehouse.layers.metrics import Metrics, metric_column
from gaugehouse.layers.silver import read_rows_processed_at
from gaugehouse.operators.joins import null_safe_join, upsert_rows
from gaugehouse.schemas import GOLD, GOLD_KEY
from gaugehouse.session import cached, empty_frame
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import ReadableTable, Table

_BOOKMARK_FILE = "bookmark.json"

# A silver ``_processed_at`` timestamp and the number of rows with that timestamp.
BookmarkPosition = tuple[datetime, int]


def add_metrics(gold: Table, measure: str, statistics: Sequence[str]) -> None:
    """Add columns for the given statistics of a measure to the gold schema. All later jobs populate them.

    No files are rewritten; existing rows have nulls in these columns until a new reading triggers a recompute.
    """
    existing_columns = gold.prepare().schema.names
    for name, data_type in (
        metric_column(measure, statistic) for statistic in statistics
    ):
        if name not in existing_columns:
            gold.add_column(name, data_type)


def aggregate_readings(
    readings: DataFrame,
    window: timedelta = MINUTE,
    gold_schema: StructType = GOLD,
    aged_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the metrics in ``gold_schema`` per window, sensor and location. A null location is its own group.

    ``aged_totals`` holds per-minute partial aggregates of readings that retention has deleted from silver.
    """
    metrics = Metrics.between(readings.schema, gold_schema)
    group_keys = _group_keys("timestamp", window)
    if aged_totals is None:
        totals = readings.groupBy(*group_keys).agg(*metrics.totals())
    elif window % MINUTE:
        raise ValueError(
            f"once readings have aged out, a window lasts whole minutes, not {window}"
        )
    else:
        by_minute = readings.withColumn(
            "window_start", floor_timestamp("timestamp", MINUTE)
        )
        retained_totals = (
            filter_unsummarised(by_minute, aged_totals, GOLD_KEY)
            .groupBy(*group_keys)
            .agg(*metrics.totals())
        )
        combined = retained_totals.unionByName(aged_totals, allowMissingColumns=True)
        totals = combined.groupBy(*_group_keys("window_start", window)).agg(
            *metrics.merged()
        )
    window_end = shift_timestamp("window_start", window).alias("window_end")
    return totals.select(
        "window_start", window_end, "sensor_id", "location", *metrics.finished()
    )


def rebuild_gold(
    silver: ReadableTable,
    gold: Table,
    window: timedelta = MINUTE,
    processed_at: datetime | None = None,
    since: datetime | None = None,
) -> None:
    """Aggregate all of silver, or the windows from ``since`` onward, and upsert into gold. Other rows are kept."""
    aged_table = aged_minutes(silver)
    updates = aggregate_readings(
        silver.read(since),
        window,
        gold.prepare().schema,
        aged_table and aged_table.read(since),
    )
    gold.upsert(updates.withColumn("_processed_at", to_timestamp_column(processed_at)))


def rebuild_gold_since(
    silver: Table, gold: Table, since: datetime, window: timedelta = MINUTE
) -> None:
    """Delete and recompute gold from the window containing ``since`` onward.

    Unlike an incremental refresh, this also accounts for readings that a replay has removed from silver.
    """
    start = period_start(since, window)
    gold.delete_between(start, None)
    rebuild_gold(silver, gold, window, since=start)


@dataclass(frozen=True)
class Bookmark:
    """High-water mark of silver aggregation: the latest ``_processed_at`` seen and its row count.

    Appended files become visible one at a time. If the next run finds more rows with that
    timestamp, the previous run read only part of the append.
    """

    folder: Folder

    def load(self) -> BookmarkPosition | None:
        """Return the saved timestamp and row count, or ``None`` before the first run."""
        text = self.folder.read_text(_BOOKMARK_FILE)
        if text is None:
            return None
        state = json.loads(text)
        return datetime.fromisoformat(state["processed_at"]), state["rows"]

    def save(self, processed_at: datetime, rows: int) -> None:
        """Record that ``rows`` rows at ``processed_at``, and all earlier rows, have been aggregated."""
        state = {"processed_at": processed_at.isoformat(), "rows": rows}
        self.folder.write_text(_BOOKMARK_FILE, json.dumps(state))


def refresh_gold(
    silver: ReadableTable,
    gold: Table,
    bookmark: Bookmark,
    since: datetime | None = None,
    window: timedelta = MINUTE,
    processed_at: datetime | None = None,
) -> None:
    """Incrementally recompute the gold rows affected by readings processed at or after ``since``.

    ``since`` defaults to the bookmark position. Each affected row is recomputed from all of its
    readings, old and new, so the result matches ``rebuild_gold``. The bookmark is saved last, so if
    a run is interrupted, the next one repeats its work.
    """
    schema = gold.prepare().schema
    start_position = (since, 0) if since else bookmark.load()
    new_readings, end_position = _read_new_readings(silver, start_position)
    if new_readings is not None and start_position is None:
        rebuild_gold(silver, gold, window, processed_at)
    elif new_readings is not None:
        with cached(
            new_readings.select(*_group_keys("timestamp", window)).distinct()
        ) as affected_groups:
            updates = _aggregate_affected_groups(
                affected_groups, silver, window, schema
            )
            gold.upsert(
                updates.withColumn("_processed_at", to_timestamp_column(processed_at))
            )
    if end_position:
        bookmark.save(*end_position)


def preview_refreshed_gold(
    silver: ReadableTable,
    gold: Table,
    bookmark: Bookmark,
    since: datetime | None = None,
    window: timedelta = MINUTE,
) -> DataFrame:
    """Return gold, or its windows from ``since`` onward, as it would be after a refresh. Nothing is written."""
    new_readings, _ = _read_new_readings(silver, bookmark.load())
    existing = gold.read(since) if gold.exists() else empty_frame(gold.spark, GOLD)
    if new_readings is None:
        return existing
    affected_groups = (
        new_readings.select(*_group_keys("timestamp", window))
        .filter(in_time_range("window_start", since, None))
        .distinct()
    )
    updates = _aggregate_affected_groups(
        affected_groups, silver, window, existing.schema
    )
    return upsert_rows(
        existing, updates.withColumn("_processed_at", F.current_timestamp()), GOLD_KEY
    )


def gold_aggregate_upsert(
    spark: SparkSession, data_dir: str, window: timedelta = MINUTE
) -> DataFrame:
    """Aggregate all of silver, upsert the result into a copy of gold and return the full table."""
    gold = snapshot.GOLD.copy(spark, data_dir, scratch_folder(spark, "gold") / "gold")
    rebuild_gold(snapshot.SILVER.open(spark, data_dir), gold, window)
    return gold.read().drop("_processed_at")


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 11, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Refresh the gold rows affected by new readings and return them, labelled 'updated' or 'inserted'."""
    work_dir = scratch_folder(spark, "gold")
    now = datetime.now(UTC)
    gold = snapshot.GOLD.copy(spark, data_dir, work_dir / "gold")
    silver = snapshot.SILVER.open(spark, data_dir)
    refresh_gold(silver, gold, Bookmark(work_dir), since, processed_at=now)
    existing_keys = snapshot.GOLD.read(spark, data_dir).select(
        *GOLD_KEY, F.lit("updated").alias("change")
    )
    refreshed = read_rows_processed_at(gold, now).drop("_processed_at")
    return null_safe_join(refreshed, existing_keys, GOLD_KEY, "left").fillna(
        {"change": "inserted"}
    )


def _group_keys(time_column: str, window: timedelta) -> list[Column | str]:
    return [
        floor_timestamp(time_column, window).alias("window_start"),
        "sensor_id",
        "location",
    ]


def _read_new_readings(
    silver: ReadableTable, position: BookmarkPosition | None
) -> tuple[DataFrame | None, BookmarkPosition | None]:
    """Return the readings after a bookmark position (``None`` if there are none) and the new position."""
    since, rows_seen = position or (None, 0)
    new_readings = (
        silver.read() if since is None else silver.read_processed_since(since)
    )
    processed_at = F.col("_processed_at")
    dimensions = ["sensor_id", "location"]
    if aged_table := aged_minutes(silver):
        # Retention may have deleted a late-arriving reading before any refresh processed it.
        aged_totals = aged_table.read().filter(
            in_time_range("processed_through", since, None)
        )
        new_readings = new_readings.select("timestamp", *dimensions, processed_at)
        new_readings = new_readings.union(
            aged_totals.select("window_start", *dimensions, "processed_through")
        )
    row_counts = new_readings.groupBy(processed_at).count()
    latest, rows_at_latest, rows_at_since = row_counts.agg(
        F.unix_micros(F.max(processed_at)),
        F.max_by("count", processed_at),
        sum_where("count", processed_at == to_timestamp_column(since)),
    ).first()
    if latest is None:
        return None, None
    latest = EPOCH + latest * MICROSECOND
    if since is not None and rows_at_since == rows_seen:
        new_readings = (
            new_readings.filter(processed_at > to_timestamp_column(since))
            if latest > as_utc(since)
            else None
        )
    return new_readings, (latest, rows_at_latest)


def _aggregate_affected_groups(
    affected_groups: DataFrame,
    silver: ReadableTable,
    window: timedelta,
    gold_schema: StructType,
) -> DataFrame:
    """Compute the gold rows for ``affected_groups``, scanning only the time ranges their windows span."""
    bounds = _with_hourly_window_bounds(affected_groups, window)

    def read_group_rows(table: ReadableTable, time_column: str) -> DataFrame:
        candidates = table.read_around(
            bounds.withColumn(time_column, F.col("timestamp")),
            same=_group_keys(time_column, window),
        )
        groups = affected_groups.withColumnRenamed("window_start", "_window")
        keyed = candidates.withColumn("_window", floor_timestamp(time_column, window))
        return null_safe_join(keyed, groups, groups.columns, "left_semi").drop(
            "_window"
        )

    aged_table = aged_minutes(silver)
    return aggregate_readings(
        read_group_rows(silver, "timestamp"),
        window,
        gold_schema,
        aged_table and read_group_rows(aged_table, "window_start"),
    )


def _with_hourly_window_bounds(groups: DataFrame, window: timedelta) -> DataFrame:
    """Explode each group into its window's first and last ``timestamp`` within every hour it overlaps."""
    first = F.col("window_start")
    last = shift_timestamp("window_start", window - MICROSECOND)
    hours = F.sequence(
        periods_since_epoch(first, HOUR), periods_since_epoch(last, HOUR)
    )
    hour_start = F.timestamp_micros(F.col("hour") * to_micros(HOUR))
    bounds = F.array(
        F.greatest(first, hour_start),
        F.least(last, shift_timestamp(hour_start, HOUR - MICROSECOND)),
    )
    return groups.withColumn("hour", F.explode(hours)).withColumn(
        "timestamp", F.explode(bounds)
    )
