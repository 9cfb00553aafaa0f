"""Location reports: daily climate, temperature excursions and hierarchy rollups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.instants import MINUTE, to_micros, micros_between, to_utc_date
from gaugehouse.layers.enrichment import with_temperature_breach_side
from gaugehouse.operators.quantiles import exact_quantiles
from gaugehouse.operators.series import find_runs
from gaugehouse.operators.trees import Forest, find_cycles
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize

# Air temperatures outside this range, in degrees Celsius, are treated as sensor errors.
CLIMATE_RANGE = (-60.0, 80.0)
# The coefficients of the Magnus formula over water.
_MAGNUS_SLOPE, _MAGNUS_DEGREES = 17.62, 243.12


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the dew point in degrees Celsius. Relative humidity must be above 0 percent."""
    gamma = F.log(humidity / 100) + _MAGNUS_SLOPE * temperature / (
        _MAGNUS_DEGREES + temperature
    )
    return _MAGNUS_DEGREES * gamma / (_MAGNUS_SLOPE - gamma)


def daily_climate(readings: DataFrame) -> DataFrame:
    """Compute exact temperature percentiles, mean dew point and the previous day's median per location and day."""
    temperature = F.col("temperature")
    humidity = F.col("humidity")
    valid_readings = readings.filter(
        temperature.between(*CLIMATE_RANGE) & (humidity > 0) & (humidity <= 100)
    )
    percentiles = {
        "p05_temperature": 0.05,
        "median_temperature": 0.5,
        "p95_temperature": 0.95,
    }
    daily_stats = exact_quantiles(
        valid_readings.withColumn("event_day", to_utc_date("timestamp")),
        ["location", "event_day"],
        {name: ("temperature", fraction) for name, fraction in percentiles.items()},
        F.count("*").alias("readings"),
        F.avg(dew_point(temperature, humidity)).alias("avg_dew_point"),
    )
    previous_day_window = (
        Window.partitionBy("location")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-1, -1)
    )
    previous_median = (
        F.first("median_temperature").over(previous_day_window).alias("previous_median")
    )
    return daily_stats.select(
        "location",
        "event_day",
        "readings",
        *percentiles,
        "avg_dew_point",
        previous_median
    )


def find_excursions(
    readings: DataFrame, locations: DataFrame, min_duration: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find runs of a sensor's readings that breach the same limit at one location for at least ``min_duration``."""
    is_sustained = micros_between("first_at", "last_at") >= to_micros(min_duration)
    runs = find_runs(
        with_temperature_breach_side(readings, locations),
        ["sensor_id"],
        ["location", "side"],
        summaries={
            "coldest": (F.min, "temperature"),
            "warmest": (F.max, "temperature"),
        },
        keep=F.isnotnull("side") & is_sustained,
    )
    peak = F.when(F.col("side") == "low", F.col("coldest")).otherwise(F.col("warmest"))
    return runs.select(
        "sensor_id",
        F.col("first_at").alias("started_at"),
        "last_at",
        "location",
        "side",
        "readings",
        peak.alias("peak_temperature"),
    )


def roll_up_hierarchy(locations: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute totals for each listed location, including all of its descendants.

    The hierarchy is maintained manually, so it may contain missing parents, which end the ancestor chain,
    or cycles. Locations in a cycle all contain each other, so they are aggregated as a single node.
    """
    nodes = locations.selectExpr("location AS node", "parent_location AS parent")
    valid_edges = nodes.join(
        locations.selectExpr("location AS parent"), "parent", "left_semi"
    )
    location_nodes = materialize(
        nodes.join(find_cycles(valid_edges), "node", "left").selectExpr(
            "node AS location",
            "ifnull(loop, node) AS node",
            "loop IS NOT NULL AS in_loop",
        )
    )
    acyclic_edges = valid_edges.join(
        location_nodes.filter("NOT in_loop"), "node", "left_semi"
    ).select("node", "parent")
    forest_edges = acyclic_edges.toDF("node", "location").join(
        location_nodes.withColumnRenamed("node", "parent"), "location"
    )
    forest = Forest(location_nodes.filter("location = node"), forest_edges)

    count_cols = ["event_count", "active_count"]
    per_sensor = gold.groupBy("location", "sensor_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    node_sensors = materialize(per_sensor.join(location_nodes, "location"))
    sensor_count_deltas = forest.distinct_marks(
        node_sensors, "sensor_id"
    ).withColumnRenamed("mark", "sensors")
    node_counts = (
        location_nodes.selectExpr("node", "1 AS locations")
        .unionByName(sensor_count_deltas, allowMissingColumns=True)
        .unionByName(node_sensors.select("node", *count_cols), allowMissingColumns=True)
    )
    totals = forest.subtree_sums(
        materialize(node_counts), ["locations", "sensors", *count_cols]
    )
    return location_nodes.join(totals, "node").select(
        "location", "locations", "in_loop", "sensors", *count_cols
    )


def daily_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature percentiles and dew point per location and day."""
    return daily_climate(snapshot.SILVER.read(spark, data_dir))


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods of at least 15 minutes in which a location was outside its temperature limits."""
    readings = snapshot.SILVER.read(spark, data_dir)
    return find_excursions(readings, snapshot.LOCATIONS.read(spark, data_dir))


def location_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reading and sensor counts for each location and all of its descendants."""
    locations = snapshot.LOCATIONS.read(spark, data_dir)
    return roll_up_hierarchy(locations, snapshot.GOLD.read(spark, data_dir))
