"""Enrich readings and metrics with attributes from the sensor and location lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import is_finite
from gaugehouse.functions.rules import temperature_breach_side
from gaugehouse.schemas import GOLD_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay
from gaugehouse.sources.parquet_table import publish
from gaugehouse.sources.scratch import output_folder


def with_temperature_breach_side(
    readings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Filter to readings with a finite temperature and add their location's limits and the breach ``side``.

    ``side`` is 'low' or 'high' when a limit is breached, and null when in range or there are no limits.
    """
    limits = locations.select("location", "low_limit", "high_limit")
    finite_readings = readings.filter(is_finite("temperature"))
    return finite_readings.join(limits, "location", "left").withColumn(
        "side", temperature_breach_side()
    )


def enrich_gold(
    gold: DataFrame, registry: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per gold row, with sensor and location attributes and a ``within_limits`` flag.

    ``within_limits`` is null if the location is not in ``locations`` or there is no finite average temperature.
    """
    sensor_lookup = registry.select(
        "sensor_id", "model", "firmware", F.lit(True).alias("registered")
    )
    location_lookup = locations.withColumn("listed", F.lit(True))
    can_check_limits = F.col("listed") & is_finite("avg_temperature")
    return (
        gold.join(sensor_lookup, "sensor_id", "left")
        .join(location_lookup, "location", "left")
        .select(
            *GOLD_KEY,
            "avg_temperature",
            "event_count",
            F.isnotnull("registered").alias("registered"),
            "model",
            "firmware",
            "kind",
            "parent_location",
            F.when(
                can_check_limits, temperature_breach_side("avg_temperature").isNull()
            ).alias("within_limits"),
        )
    )


def gold_enrich(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write an enriched copy of gold that dashboards can filter by model, firmware and location kind."""
    enriched = enrich_gold(
        snapshot.GOLD.read(spark, data_dir),
        snapshot.REGISTRY.read(spark, data_dir),
        snapshot.LOCATIONS.read(spark, data_dir),
    )
    return publish(
        enriched, output_folder(spark, path, "enriched").path, ByDay("window_start")
    )
