"""Delete expired readings from silver after archiving them as hourly aggregates."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import HOUR, as_utc, hour_start, period_start
from gaugehouse.functions.numbers import finite_or_null
from gaugehouse.layers.aged import merge_into_summaries, record_expired_readings
from gaugehouse.operators.series import MergeableAggregate
from gaugehouse.schemas import DOUBLE, TIMESTAMP, LONG, STRING, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay, Layout
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import Table, open_table

_ARCHIVE_KEY = ["sensor_id", "hour_start"]
ARCHIVE_LAYOUT = Layout(
    schema_of(
        sensor_id=STRING,
        hour_start=TIMESTAMP,
        event_count=LONG,
        temperature_count=LONG,
        temperature_sum=DOUBLE,
        min_temperature=DOUBLE,
        max_temperature=DOUBLE,
        processed_through=TIMESTAMP,
    ),
    ByDay("hour_start"),
    key=_ARCHIVE_KEY,
    required=_ARCHIVE_KEY,
)


def archive_expired_readings(silver: Table, archive: Table, cutoff: datetime) -> None:
    """Merge the readings before ``cutoff`` into the hourly archive, then delete them from silver.

    Each archive row stores its latest ``_processed_at`` as a high-water mark. A retry after a failure
    between the steps therefore does not double-count, while late data for an archived hour is still
    merged. Silver retains enough state to prevent deleted readings from being re-ingested and to keep
    counting them in gold.
    """
    if period_start(cutoff, HOUR) != as_utc(cutoff):
        raise ValueError(f"the cutoff must be the start of an hour, not {cutoff}")
    expired = silver.prepare().read(until=cutoff)
    record_expired_readings(expired, silver)
    merge_exprs = [
        agg_func(name).alias(name) for name, (agg_func, _) in _aggregate_specs().items()
    ]
    merge_into_summaries(
        expired.withColumn("hour_start", hour_start()),
        archive,
        _summary_aggregates(),
        merge_exprs,
    )
    silver.delete_between(None, cutoff)


def read_hourly_history(silver: DataFrame, archive: DataFrame) -> DataFrame:
    """Return hourly aggregates per sensor from both tiers: 'archive' and 'live' (still in silver)."""
    live = (
        silver.groupBy("sensor_id", hour_start())
        .agg(*_summary_aggregates())
        .withColumn("tier", F.lit("live"))
    )
    return live.unionByName(archive.withColumn("tier", F.lit("archive"))).select(
        *_ARCHIVE_KEY,
        "tier",
        "event_count",
        F.try_divide("temperature_sum", "temperature_count").alias("avg_temperature"),
        "min_temperature",
        "max_temperature",
    )


def silver_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 10, 31, 6, tzinfo=UTC),
) -> DataFrame:
    """Apply retention to a copy of silver and return the hourly aggregates of both tiers."""
    scratch_dir = scratch_folder(spark, "retention")
    silver = snapshot.SILVER.copy(spark, data_dir, scratch_dir / "silver")
    archive = open_table(spark, scratch_dir / "archive", ARCHIVE_LAYOUT)
    archive_expired_readings(silver, archive, cutoff)
    return read_hourly_history(silver.read(), archive.read())


def _aggregate_specs() -> dict[str, tuple[MergeableAggregate, Column]]:
    temperature = finite_or_null("temperature")
    return {
        "event_count": (F.sum, F.lit(1)),
        "temperature_count": (F.sum, temperature.isNotNull().cast("int")),
        "temperature_sum": (F.sum, temperature),
        "min_temperature": (F.min, temperature),
        "max_temperature": (F.max, temperature),
        "processed_through": (F.max, F.col("_processed_at")),
    }


def _summary_aggregates() -> list[Column]:
    return [
        agg_func(expr).alias(name)
        for name, (agg_func, expr) in _aggregate_specs().items()
    ]
