"""Hourly and daily rollups of the gold table, which reduce the data scanned by long-range dashboards."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import DAY, HOUR, floor_timestamp
from gaugehouse.functions.numbers import finite_or_null, is_finite
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay
from gaugehouse.sources.parquet_table import publish
from gaugehouse.sources.scratch import output_folder


def roll_up_periods(gold_df: DataFrame) -> DataFrame:
    """Aggregate gold by hour and day (``grain``) at sensor, location and fleet level (``scope``).

    Minute rows are pre-aggregated by hour, sensor and location before the six grouping sets are applied.
    """
    partial_aggs = {
        "event_count": (F.sum, "event_count"),
        "active_count": (F.sum, "active_count"),
        "min_temperature": (F.min, finite_or_null("min_temperature")),
        "max_temperature": (F.max, finite_or_null("max_temperature")),
        "humidity_sum": (F.sum, finite_or_null("avg_humidity") * F.col("event_count")),
        "humidity_weight": (
            F.sum,
            F.when(is_finite("avg_humidity"), F.col("event_count")),
        ),
    }
    hourly_df = (
        gold_df.groupBy(
            floor_timestamp("window_start", HOUR).alias("hour"), "sensor_id", "location"
        )
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in partial_aggs.items()
            )
        )
        .withColumn("day", floor_timestamp("hour", DAY))
    )
    grouping_sets = [
        [grain, *member]
        for grain, member in product(["hour", "day"], [["sensor_id"], ["location"], []])
    ]
    scope = (
        F.when(F.grouping("sensor_id") == 0, "sensor")
        .when(F.grouping("location") == 0, "location")
        .otherwise("fleet")
    )
    return (
        hourly_df.groupingSets(grouping_sets, "hour", "day", "sensor_id", "location")
        .agg(
            scope.alias("scope"),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in partial_aggs.items()
            ),
        )
        .select(
            F.when(F.isnull("hour"), "day").otherwise("hour").alias("grain"),
            "scope",
            F.coalesce("hour", "day").alias("period_start"),
            F.coalesce("sensor_id", "location").alias("member"),
            "event_count",
            "active_count",
            "min_temperature",
            "max_temperature",
            F.try_divide("humidity_sum", "humidity_weight").alias("avg_humidity"),
        )
    )


def multi_resolution_rollup(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write hourly and daily rollups so that charts spanning months avoid scanning minute-level data."""
    rollup_df = roll_up_periods(snapshot.GOLD.read(spark, data_dir))
    return publish(
        rollup_df, output_folder(spark, path, "periods").path, ByDay("period_start")
    )
