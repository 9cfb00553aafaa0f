"""Detect sensor ids and locations whose spelling differs from the lookup tables.

All jobs compare strings exactly, so a variant splits a sensor's or location's metrics across two keys
and fails to match its limits and calibrations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.sources import snapshot


def find_misspelt_names(
    readings: DataFrame, registry: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return unknown sensor ids and locations that are variants of known ones, with their reading counts.

    Two names are variants if they differ only in case, surrounding whitespace or Unicode form. If
    several known names match, the one that sorts first is suggested.
    """
    agg_funcs = {"readings": F.sum, "first_at": F.min, "last_at": F.max}
    observed_names = (
        readings.groupBy("sensor_id", "location")
        .agg(
            F.count("*").alias("readings"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .selectExpr(
            "stack(2, 'sensor', sensor_id, 'location', location) AS (kind, sent_as)",
            *agg_funcs
        )
        .groupBy("kind", "sent_as")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )
    sensors = registry.selectExpr("'sensor' AS kind", "sensor_id AS listed_as")
    known_names = sensors.union(locations.selectExpr("'location'", "location"))
    suggestions = known_names.groupBy("kind", _collation_key("listed_as")).agg(
        F.min("listed_as").alias("listed_as")
    )
    return (
        observed_names.join(
            known_names.toDF("kind", "sent_as"), ["kind", "sent_as"], "left_anti"
        )
        .select("*", _collation_key("sent_as"))
        .join(suggestions, ["kind", "loosely"])
        .select("kind", "sent_as", "listed_as", *agg_funcs)
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor ids and locations that differ from a known name only in case, padding or Unicode form."""
    return find_misspelt_names(
        snapshot.SILVER.read(spark, data_dir),
        snapshot.REGISTRY.read(spark, data_dir),
        snapshot.LOCATIONS.read(spark, data_dir),
    )


def _collation_key(column_name: str) -> Column:
    return F.collate(F.btrim(column_name, F.lit(" \t\r\n")), "UNICODE_CI").alias(
        "loosely"
    )
