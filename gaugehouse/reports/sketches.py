"""Sketch-based approximations for queries whose exact result would shuffle every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import DAY, floor_timestamp, hour_start
from gaugehouse.functions.numbers import finite_or_null
from gaugehouse.operators.bloom import BloomFilter
from gaugehouse.schemas import MEASURES, READING_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay
from gaugehouse.sources.parquet_table import publish
from gaugehouse.sources.scratch import output_folder, scratch_folder

# 2 ** 14 HyperLogLog registers take about 8 KB, for a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
PERCENTS = (1, 25, 50, 75, 99)


def hourly_activity_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of distinct sensors and readings per ingestion hour.

    Keys are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return (
        bronze.dropna(subset=READING_KEY)
        .groupBy(hour_start("_ingested_at"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("sensor_id"), _REGISTER_BITS).alias("sensors"),
            F.hll_sketch_agg(F.xxhash64(*READING_KEY), _REGISTER_BITS).alias(
                "readings"
            ),
        )
    )


def activity_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors and readings per hour, per day and overall by merging hourly sketches."""
    aggregates = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("sensors", "readings")
        ),
    ]
    periods = {"hour": F.col("hour_start"), "day": floor_timestamp("hour_start", DAY)}
    hourly, daily = (
        sketches.groupBy(F.lit(grain).alias("grain"), start.alias("period_start")).agg(
            *aggregates
        )
        for grain, start in periods.items()
    )
    return hourly.union(daily).union(
        sketches.agg(F.lit("all"), F.lit(None), *aggregates)
    )


def quantiles_by_location(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles per location and measure in a single pass."""

    def summarise_measure(measure: str) -> Column:
        fractions = [percent / 100 for percent in PERCENTS]
        estimates = F.percentile_approx(
            finite_or_null(measure), fractions, _RANK_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_or_null(measure)).alias("readings"),
            F.map_from_arrays(F.lit(list(PERCENTS)), estimates).alias("estimates"),
        )

    return (
        readings.groupBy("location")
        .agg(F.array(*map(summarise_measure, MEASURES)).alias("summaries"))
        .select("location", F.inline("summaries"))
        .select("*", F.explode("estimates").alias("pct", "estimate"))
        .select("location", "measure", "pct", "readings", "estimate")
    )


def approx_active_sensors(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store hourly sketches and use them to estimate distinct sensors and readings."""
    sketches = hourly_activity_sketches(snapshot.BRONZE.read(spark, data_dir))
    path = output_folder(spark, path, "sketches").path
    return activity_estimates(publish(sketches, path, ByDay("hour_start")))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quantiles per location, as a baseline for alert thresholds."""
    return quantiles_by_location(snapshot.SILVER.read(spark, data_dir))


def approx_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bronze reading keys against a stored Bloom filter of silver's keys."""
    bloom_filter = BloomFilter(scratch_folder(spark, "seen-keys"), READING_KEY)
    bloom_filter.build(snapshot.SILVER.read(spark, data_dir))
    return bloom_filter.screen(
        snapshot.BRONZE.read(spark, data_dir).select(READING_KEY).dropna().distinct()
    )
