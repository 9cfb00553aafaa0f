"""Estimate each sensor's baseline temperature and standard deviation by iterative sigma clipping.

The retained values always form an interval, so two bounds are enough to track them. Values are
pre-aggregated into a histogram, which leaves few rows even for a high-volume sensor.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import is_finite
from gaugehouse.operators.hot_groups import transform_by_group_size
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize


def clipped_baselines(readings: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return each sensor's temperature mean and sample standard deviation after sigma clipping.

    Each iteration removes all values more than ``n_sigma`` standard deviations from the mean of the
    remaining values. ``rounds`` counts the iterations that removed a value; there is no iteration limit.
    """
    histogram = materialize(
        readings.filter(is_finite("temperature"))
        .groupBy("sensor_id", F.col("temperature").alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    clipped = transform_by_group_size(
        histogram,
        ["sensor_id"],
        in_one_task=lambda df: _clip_with_arrays(df, n_sigma),
        spread=lambda df: _clip_distributed(df, n_sigma),
    )
    return clipped.select(
        "sensor_id",
        "state.kept",
        (F.col("total") - F.col("state.kept")).alias("removed"),
        "state.rounds",
        F.col("state.mean").alias("base_temperature"),
        "state.spread",
    )


def robust_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a baseline temperature for each sensor that is robust to spikes and error codes."""
    return clipped_baselines(snapshot.SILVER.read(spark, data_dir))


def _literal_struct(**fields) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _initial_clip_state() -> Column:
    # F.aggregate infers its type from the initial state, and would turn null into 0 in a non-nullable field.
    zero = F.lit(0).cast("long")
    null_double = F.lit(None).cast("double")
    return _literal_struct(
        low=-math.inf,
        high=math.inf,
        rounds=0,
        done=False,
        kept=zero,
        mean=0.0,
        spread=null_double,
    )


def _next_clip_state(state: Column, moments: Column, n_sigma: float) -> Column:
    """Compute the next clipping state from the moments of the values within the current bounds."""
    count = moments["count"]
    min_value = moments["least"]
    max_value = moments["greatest"]
    has_variance = min_value < max_value
    mean = F.when(has_variance, moments["mean"]).otherwise(min_value)
    stddev = F.when(
        has_variance, F.sqrt(F.try_divide(moments["squares"], count - 1))
    ).when(count > 1, 0.0)
    low = mean - n_sigma * stddev
    high = mean + n_sigma * stddev
    has_outliers = (
        has_variance & is_finite(low) & ((min_value < low) | (max_value > high))
    )
    return _literal_struct(
        low=F.greatest(min_value, low),
        high=F.least(max_value, high),
        rounds=state["rounds"] + has_outliers.cast("int"),
        done=~has_outliers,
        kept=count,
        mean=mean,
        spread=stddev,
    )


def _clip_with_arrays(histogram: DataFrame, n_sigma: float) -> DataFrame:
    """Run all clipping iterations in a single expression over each sensor's array of values."""

    def update_moments(moments: Column, entry: Column) -> Column:
        value = entry["value"]
        count = moments["count"] + entry["copies"]
        mean_delta = (value - moments["mean"]) * entry["copies"] / count
        return _literal_struct(
            count=count,
            mean=moments["mean"] + mean_delta,
            squares=moments["squares"]
            + (value - moments["mean"]) * mean_delta * moments["count"],
            least=F.least(moments["least"], value),
            greatest=value,
        )

    def clip_once(state: Column, _: Column) -> Column:
        inliers = F.filter(
            "entries", lambda entry: entry["value"].between(state["low"], state["high"])
        )
        initial = _literal_struct(
            count=F.lit(0).cast("long"),
            mean=0.0,
            squares=0.0,
            least=math.inf,
            greatest=0.0,
        )
        next_state = F.aggregate(
            inliers,
            initial,
            update_moments,
            lambda acc: _next_clip_state(state, acc, n_sigma),
        )
        return F.when(state["done"], state).otherwise(next_state)

    sensor_histograms = histogram.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(F.struct("value", "copies"))).alias("entries"),
        F.sum("copies").alias("total"),
    )
    # Every iteration but the last removes an entry, so the entry count bounds the number of iterations.
    final_state = F.explode(
        F.array(F.aggregate("entries", _initial_clip_state(), clip_once))
    )
    return sensor_histograms.select("sensor_id", "total", final_state.alias("state"))


def _clip_distributed(histogram: DataFrame, n_sigma: float) -> DataFrame:
    """Run each iteration as a distributed aggregation, for sensors with too many distinct values for one task."""
    value, frequency = F.col("value"), F.col("copies")
    active = histogram.groupBy("sensor_id").agg(F.sum(frequency).alias("total"))
    active = active.withColumn("state", _initial_clip_state())
    converged = []
    while not converged or not active.isEmpty():
        inliers = histogram.join(active, "sensor_id").filter(
            "value BETWEEN state.low AND state.high"
        )
        means = inliers.groupBy("sensor_id").agg(
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean")
        )
        moments = _literal_struct(
            count=F.sum(frequency),
            mean=F.first("mean"),
            squares=F.sum(frequency * (value - F.col("mean")) ** 2),
            least=F.min(value),
            greatest=F.max(value),
        )
        next_states = materialize(
            inliers.join(means, "sensor_id")
            .groupBy("sensor_id", "total", "state")
            .agg(moments.alias("moments"))
            .withColumn(
                "state", _next_clip_state(F.col("state"), F.col("moments"), n_sigma)
            )
            .drop("moments")
        )
        converged.append(next_states.filter("state.done"))
        active = next_states.filter("NOT state.done")
    return reduce(DataFrame.unionByName, converged)
