"""Groups of co-located sensors with correlated temperatures.

Correlation over shared hours does not satisfy the triangle inequality, so an exact result requires
comparing every pair of sensors at a location. The computation is split into matrix tiles of bounded
size and distributed across tasks. Pairs are never materialized as rows: each tile emits only link
counts and connectivity.
"""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import HOUR, periods_since_epoch
from gaugehouse.models import correlation_tiles
from gaugehouse.operators.graphs import connected_components
from gaugehouse.operators.quantiles import hourly_medians
from gaugehouse.session import TILE_SENSORS
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize

# Pickle the tile module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(correlation_tiles)


def group_correlated_sensors(
    readings: DataFrame,
    registry: DataFrame,
    min_hours: int = 24,
    min_correlation: float = 0.97,
) -> DataFrame:
    """Assign each registered sensor to a group: its connected component in the correlation graph.

    Two sensors are linked if they share a home location and their hourly median temperatures are
    highly correlated over enough shared hours. The group ID is the smallest sensor ID in the group.
    """
    link_tile = correlation_tiles.link_tile

    def find_links(tile: pd.DataFrame) -> pd.DataFrame:
        return link_tile(tile, min_hours, min_correlation)

    tiles = _assign_tiles(
        materialize(_build_hourly_series(readings, registry, min_hours))
    )
    per_tile = tiles.groupBy("home_location", "row_block", "column_block")
    tile_links = materialize(
        per_tile.applyInPandas(
            find_links, "sensor_id string, reaches string, links long"
        )
    )
    components = connected_components(tile_links.select("sensor_id", "reaches")).toDF(
        "sensor_id", "root"
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("followers")
    )
    return (
        registry.join(components, "sensor_id", "left")
        .join(
            tile_links.groupBy("sensor_id").agg(F.sum("links").alias("links")),
            "sensor_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("root", "sensor_id"))
        .join(non_root_counts, "group_id", "left")
        .select(
            "sensor_id",
            "group_id",
            (F.zeroifnull("followers") + 1).alias("group_size"),
            F.zeroifnull("links").alias("links"),
        )
    )


def correlated_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify redundant sensors: those at the same location with highly correlated temperatures."""
    readings = snapshot.SILVER.read(spark, data_dir)
    return group_correlated_sensors(readings, snapshot.REGISTRY.read(spark, data_dir))


def _build_hourly_series(
    readings: DataFrame, registry: DataFrame, min_hours: int
) -> DataFrame:
    """Collect hourly medians into one row per sensor with a home location and at least ``min_hours`` values."""
    point = F.struct(
        periods_since_epoch("hour_start", HOUR).alias("hour"), "temperature"
    )
    return (
        hourly_medians(readings, ["sensor_id"], "temperature")
        .groupBy("sensor_id")
        .agg(F.collect_list(point).alias("points"))
        .where(F.array_size("points") >= min_hours)
        .join(registry.where(F.isnotnull("home_location")), "sensor_id")
        .selectExpr(
            "sensor_id",
            "home_location",
            "points.hour AS hours",
            "points.temperature AS values",
        )
    )


def _assign_tiles(series: DataFrame) -> DataFrame:
    """Hash-partition each location's sensors into blocks, and replicate each sensor to its block's tiles."""
    block_size = TILE_SENSORS.get(series.sparkSession)
    block_counts = series.groupBy("home_location").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    own_block = F.pmod(F.xxhash64("sensor_id"), "blocks")
    other_block = F.col("other_block")
    return (
        series.join(block_counts, "home_location")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            *series.columns,
            F.least(own_block, other_block).alias("row_block"),
            F.greatest(own_block, other_block).alias("column_block"),
            (own_block <= other_block).alias("on_rows"),
            (own_block >= other_block).alias("on_columns"),
        )
    )
