"""Keys and aggregates of the readings that retention has deleted from silver.

The keys prevent a redelivery or replay from reinserting those readings. The per-minute partial
aggregates let gold still include them when late-arriving data causes a minute to be recomputed.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.functions.instants import EPOCH, MICROSECOND, MINUTE, floor_timestamp
from gaugehouse.layers.metrics import Metrics
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.schemas import GOLD_KEY, READING_KEY, event_fields
from gaugehouse.sources.layouts import ByDay, Layout
from gaugehouse.sources.tables import ReadableTable, Table, evolve_schema


def aged_keys(silver: ReadableTable) -> Table | None:
    """Return the table of expired reading keys, or ``None`` if retention has never run."""
    return (
        table
        if isinstance(silver, Table) and (table := _aged_keys_table(silver)).exists()
        else None
    )


def aged_minutes(silver: ReadableTable) -> Table | None:
    """Return the table of expired readings' aggregates and ``processed_through`` watermarks per gold key, if any."""
    return (
        table
        if isinstance(silver, Table)
        and (table := _aged_minutes_table(silver, StructType())).exists()
        else None
    )


def get_retention_watermark(silver: Table) -> datetime | None:
    """Return the latest expired event time plus one microsecond, or ``None`` if nothing has expired."""
    keys_table = aged_keys(silver)
    latest_micros = (
        keys_table
        and keys_table.read().agg(F.unix_micros(F.max("timestamp"))).first()[0]
    )
    return None if latest_micros is None else EPOCH + (latest_micros + 1) * MICROSECOND


def record_expired_readings(expired: DataFrame, silver: Table) -> None:
    """Record the keys and aggregates of ``silver`` rows that are about to be deleted. Idempotent."""
    keys_table = _aged_keys_table(silver).prepare()
    keys_table.append(
        expired.select(READING_KEY).join(
            keys_table.read_around(expired), READING_KEY, "left_anti"
        )
    )

    metrics = Metrics.between(expired.schema, None)
    readings = expired.withColumn("window_start", floor_timestamp("timestamp", MINUTE))
    agg_exprs = [*metrics.totals(), F.max("_processed_at").alias("processed_through")]
    schema = readings.groupBy(GOLD_KEY).agg(*agg_exprs).schema
    minutes_table = _aged_minutes_table(silver, schema)
    evolve_schema(minutes_table, schema)
    merge_into_summaries(
        readings,
        minutes_table,
        agg_exprs,
        [*metrics.merged(), F.max("processed_through").alias("processed_through")],
    )


def merge_into_summaries(
    readings: DataFrame,
    summaries: Table,
    agg_exprs: Sequence[Column],
    merge_exprs: Sequence[Column],
) -> None:
    """Aggregate the readings not yet included in ``summaries`` and merge them into it by key."""
    key_columns = list(summaries.layout.key)
    existing = summaries.prepare().read_around(readings)
    new_summaries = (
        filter_unsummarised(readings, existing, key_columns)
        .groupBy(key_columns)
        .agg(*agg_exprs)
    )
    summaries.upsert(
        new_summaries.unionByName(existing).groupBy(key_columns).agg(*merge_exprs)
    )


def filter_unsummarised(
    readings: DataFrame, summaries: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return readings with no summary for their key, or processed after its ``processed_through`` watermark.

    The excluded readings are still in silver only because retention was interrupted before deleting them.
    """
    joined = null_safe_join(
        readings,
        summaries.select(*key_columns, "processed_through"),
        key_columns,
        "left",
    )
    return joined.filter(
        "processed_through IS NULL OR _processed_at > processed_through"
    ).drop("processed_through")


def _aged_keys_table(silver: Table) -> Table:
    return silver.companion(
        "aged_keys", Layout(event_fields(*READING_KEY), ByDay("timestamp"), READING_KEY)
    )


def _aged_minutes_table(silver: Table, schema: StructType) -> Table:
    return silver.companion(
        "aged_minutes", Layout(schema, ByDay("window_start"), GOLD_KEY)
    )
