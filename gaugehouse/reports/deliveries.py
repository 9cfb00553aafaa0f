"""Audits of bronze deliveries: duplicates, provenance and reconciliation between layers."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.columns import (
    first_matching_condition_name,
    matching_condition_names,
    nulls_last_sort_key,
)
from gaugehouse.functions.instants import (
    MINUTE,
    floor_timestamp,
    hour_start,
    to_timestamp_column,
    to_utc_date,
)
from gaugehouse.functions.numbers import sum_where, varies
from gaugehouse.functions.rules import BASIC_RULES, RuleSet
from gaugehouse.schemas import GOLD_KEY, PROVENANCE_COLUMNS, READING_KEY, VALUE_COLUMNS
from gaugehouse.sources import snapshot


def summarize_ingestion_runs(
    bronze: DataFrame, silver: DataFrame, rules: RuleSet = BASIC_RULES
) -> DataFrame:
    """Count the invalid, already stored, duplicate and new rows in each ingestion run.

    The keys of invalid rows are set to null first, so they aggregate into a single count per run.
    """
    key_if_valid = [
        F.when(rules.passes(), F.col(name)).alias(name) for name in READING_KEY
    ]
    is_invalid = F.isnull("timestamp")
    reading_window = Window.partitionBy(*READING_KEY)
    stored_keys = silver.select(*READING_KEY, F.lit(True).alias("stored"))
    drop_reason = first_matching_condition_name(
        invalid=is_invalid,
        already_stored=F.col("stored"),
        earlier_run=F.col("_ingested_at") > F.min("_ingested_at").over(reading_window),
    )
    copies, is_new = F.col("copies"), F.isnull("fate")
    return (
        bronze.groupBy(*key_if_valid, "_ingested_at")
        .agg(F.count("*").alias("copies"))
        .join(stored_keys, READING_KEY, "left")
        .withColumn("fate", drop_reason)
        .groupBy("_ingested_at")
        .agg(
            F.sum(copies).alias("rows_in"),
            *(
                sum_where(copies, F.col("fate") == name).alias(name)
                for name in ("invalid", "already_stored", "earlier_run")
            ),
            sum_where(copies - 1, is_new).alias("same_run"),
            F.count_if(is_new).alias("new_readings"),
        )
    )


def find_duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Find duplicate readings in bronze and the columns in which their copies differ.

    Conflicting duplicates matter because deduplication resolves them silently. Most readings arrive
    once, so versions and messages are counted only for keys that a simple count shows to be duplicated.
    """
    keyed_rows = bronze.dropna(subset=READING_KEY)
    duplicate_keys = keyed_rows.groupBy(READING_KEY).count().filter("count > 1")
    version_cols = [*READING_KEY, *VALUE_COLUMNS]
    message_cols = [*READING_KEY, *PROVENANCE_COLUMNS]
    is_version = F.col("is_version")
    is_message = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in PROVENANCE_COLUMNS)
    )

    def has_conflict(name: str) -> Column:
        partially_null = F.count(name).between(1, F.count_if(is_version) - 1)
        return varies(name) | partially_null

    return (
        keyed_rows.join(duplicate_keys, READING_KEY, "left_semi")
        .groupingSets([version_cols, message_cols], *version_cols, *PROVENANCE_COLUMNS)
        .agg(
            (F.grouping("status") == 0).alias("is_version"),
            F.count("*").alias("copies"),
            F.min("_ingested_at").alias("first_ingested"),
            F.max("_ingested_at").alias("last_ingested"),
        )
        .groupBy(READING_KEY)
        .agg(
            sum_where("copies", is_version).alias("copies"),
            F.count_if(is_message).alias("messages"),
            F.count_if(is_version).alias("versions"),
            matching_condition_names(
                **{name: has_conflict(name) for name in VALUE_COLUMNS}
            ).alias("differing"),
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
        )
    )


def trace_to_source(
    silver: DataFrame, bronze: DataFrame, rules: RuleSet = BASIC_RULES
) -> DataFrame:
    """Trace each silver reading still present in bronze to the message that first delivered it.

    ``values_found`` indicates whether any valid copy matches the stored values exactly. Copies are
    aggregated to one row per version first, so heavy duplication does not inflate the join.
    """
    source_cols = ["_ingested_at", *PROVENANCE_COLUMNS]
    sort_key = nulls_last_sort_key(
        "_ingested_at", "_kafka_partition", "_kafka_offset", "_kafka_topic"
    )
    versions = (
        bronze.filter(rules.passes())
        .groupBy(*READING_KEY, F.struct(*VALUE_COLUMNS).alias("delivered"))
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    stored_values = silver.select(
        *READING_KEY, F.struct(*VALUE_COLUMNS).alias("stored")
    )
    return (
        versions.join(stored_values, READING_KEY)
        .groupBy(READING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first").alias("first"),
            F.bool_or(F.col("delivered") == F.col("stored")).alias("values_found"),
        )
        .select(
            *READING_KEY,
            "copies",
            *(f"first.{name}" for name in source_cols),
            "values_found",
        )
    )


def changes_since(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Compare bronze's row and reading counts at ``as_of`` with its current counts, per event-time hour.

    Bronze is append-only, so its state at any point in time is the rows ingested by then. An hour is
    marked ``changed`` only if it gained a new reading; duplicates do not count.
    """
    has_key = F.isnotnull("sensor_id") & F.isnotnull("timestamp")
    return (
        bronze.groupBy(READING_KEY)
        .agg(
            F.count_if(F.col("_ingested_at") <= to_timestamp_column(as_of)).alias(
                "then"
            ),
            F.count("*").alias("now"),
        )
        .groupBy(hour_start())
        .agg(
            F.sum("then").alias("rows_then"),
            F.sum("now").alias("rows_now"),
            F.count_if(has_key & (F.col("then") > 0)).alias("readings_then"),
            F.count_if(has_key).alias("readings_now"),
        )
        .withColumn("changed", F.col("readings_now") > F.col("readings_then"))
    )


def reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count, per day, the keys whose silver and gold event counts match, differ or exist in only one layer.

    Both tables are unioned into one aggregation, which avoids an aggregation followed by a full outer join.
    """
    null_count = F.lit(None).cast("long")
    readings = silver.select(
        floor_timestamp("timestamp", MINUTE),
        "sensor_id",
        "location",
        F.lit(1),
        null_count,
    )
    metrics = gold.select(*GOLD_KEY, null_count.alias("readings"), "event_count")
    match_status = first_matching_condition_name(
        silver_only=F.isnull("event_count"),
        gold_only=F.isnull("readings"),
        count_equal=F.col("readings") == F.col("event_count"),
        count_differs=F.lit(True),
    )
    return (
        metrics.union(readings)
        .groupBy(GOLD_KEY)
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("event_count").alias("event_count"),
        )
        .groupBy(
            to_utc_date("window_start").alias("event_day"),
            match_status.alias("verdict"),
        )
        .agg(
            F.count("*").alias("group_count"),
            F.zeroifnull(F.sum("readings")).alias("silver_events"),
            F.zeroifnull(F.sum("event_count")).alias("gold_events"),
        )
    )


def ingest_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per ingestion run, why fewer rows reach silver than were ingested."""
    return summarize_ingestion_runs(*_read_bronze_and_pruned_silver(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List redelivered readings and their conflicting columns, since deduplication keeps only one copy."""
    return find_duplicate_deliveries(snapshot.BRONZE.read(spark, data_dir))


def reading_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the source message of each stored reading, so that suspect values can be traced."""
    bronze, silver = _read_bronze_and_pruned_silver(spark, data_dir)
    return trace_to_source(silver, bronze)


def bronze_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 11, 2, 6, tzinfo=UTC),
) -> DataFrame:
    """Report which hours gained readings after ``as_of``, so that only those need reprocessing."""
    return changes_since(snapshot.BRONZE.read(spark, data_dir), as_of)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold's event counts against the readings in silver for each day."""
    return reconcile(
        snapshot.SILVER.read(spark, data_dir), snapshot.GOLD.read(spark, data_dir)
    )


def _read_bronze_and_pruned_silver(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read bronze, and silver pruned to the times covered by valid bronze rows.

    The timestamp is part of the reading key, so no other part of silver can match a valid bronze row.
    """
    bronze = snapshot.BRONZE.read(spark, data_dir)
    silver = snapshot.SILVER.open(spark, data_dir)
    return bronze, silver.read_around(
        bronze.filter(BASIC_RULES.passes()), same=READING_KEY
    )
