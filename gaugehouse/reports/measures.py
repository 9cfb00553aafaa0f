"""Distribution profiles, drift and pairwise correlations of the four measures."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import finite_or_null, is_finite, varies
from gaugehouse.functions.rules import LIMITS
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.schemas import MEASURES
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize

# Histogram bin widths. They are powers of two, so that bin edges are exact.
BIN_WIDTHS = {"temperature": 4.0, "humidity": 4.0, "pressure": 8.0, "ph": 0.25}


def profile_by_model(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute null, non-finite and out-of-range counts and summary statistics per model and measure.

    Rows are pre-aggregated per sensor before the registry join. A model's variance is then the sum
    of the within-sensor and between-sensor variance.
    """
    summaries = F.array(*(_sensor_summary(measure) for measure in MEASURES))
    sensor_stats = materialize(
        bronze.groupBy("sensor_id")
        .agg(summaries.alias("summaries"))
        .join(registry.select("sensor_id", "model"), "sensor_id", "left")
        .select("model", F.inline("summaries"))
    )
    group_keys = ["model", "measure"]
    value_count = F.col("values")
    model_mean = F.try_divide(
        F.sum(value_count * F.col("mean")), F.sum(value_count)
    ).alias("mean_value")
    raw_sum_squares = F.sum(
        value_count * (F.col("variance") + (F.col("mean") - F.col("mean_value")) ** 2)
    )
    sum_squares = F.when(F.min("least") < F.max("greatest"), raw_sum_squares).otherwise(
        0.0
    )
    count_columns = [
        "row_count",
        "null_count",
        "nonfinite_count",
        "below_count",
        "above_count",
    ]
    return (
        null_safe_join(
            sensor_stats, sensor_stats.groupBy(group_keys).agg(model_mean), group_keys
        )
        .groupBy(group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
            F.first("mean_value").alias("mean_value"),
            F.when(
                F.sum(value_count) > 1, F.sqrt(sum_squares / (F.sum(value_count) - 1))
            ).alias("stddev_value"),
        )
    )


def distribution_shift(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return each measure's incoming and historical histograms and population stability index (``psi``).

    Add-one smoothing keeps the index finite when a bin is empty on one side.
    """
    bins = F.array(
        *(_histogram_bin(measure, width) for measure, width in BIN_WIDTHS.items())
    )

    def assign_bins(df: DataFrame, is_incoming: bool) -> DataFrame:
        return df.select(F.inline(bins), F.lit(is_incoming).alias("is_incoming"))

    histograms = materialize(
        assign_bins(history, False)
        .union(assign_bins(incoming, True))
        .filter(F.isnotnull("bin_start"))
        .groupBy("measure", "bin_start")
        .agg(
            F.count_if(~F.col("is_incoming")).alias("history_count"),
            F.count_if("is_incoming").alias("incoming_count"),
        )
    )
    # Each side's proportions sum to 1, so the totals cancel out of the log term.
    actual = F.col("incoming_count") + 1
    expected = F.col("history_count") + 1
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    psi = F.when(varies(actual / expected), psi).otherwise(0.0)
    return histograms.join(
        histograms.groupBy("measure").agg(psi.alias("psi")), "measure"
    )


def correlations_by_sensor(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per sensor and measure pair, over readings where both are finite."""
    pairs = F.array(*(_correlation(*pair) for pair in combinations(MEASURES, 2)))
    per_sensor = readings.groupBy("sensor_id").agg(pairs.alias("pairs"))
    return per_sensor.select("sensor_id", F.inline("pairs"))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw values of each hardware model, to help set the valid ranges."""
    bronze = snapshot.BRONZE.read(spark, data_dir)
    return profile_by_model(bronze, snapshot.REGISTRY.read(spark, data_dir))


def measure_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the distribution drift of bronze against silver, to detect unit changes or fleet-wide drift."""
    incoming = snapshot.BRONZE.read(spark, data_dir)
    return distribution_shift(incoming, snapshot.SILVER.read(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of measures per sensor; a loss of correlation suggests a failing probe."""
    return correlations_by_sensor(snapshot.SILVER.read(spark, data_dir))


def _sensor_summary(measure: str) -> Column:
    value, (low, high) = finite_or_null(measure), LIMITS.get(
        measure, (-math.inf, math.inf)
    )
    return F.struct(
        F.lit(measure).alias("measure"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(measure)).alias("null_count"),
        (F.count(measure) - F.count(value)).alias("nonfinite_count"),
        F.count_if(value < low).alias("below_count"),
        F.count_if(value > high).alias("above_count"),
        F.count(value).alias("values"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
    )


def _histogram_bin(measure: str, width: float) -> Column:
    """Compute the histogram bin using doubles; ``floor`` returns a long, which extreme values overflow."""
    value = finite_or_null(measure)
    remainder = value % width
    bin_start = value - remainder - F.when(remainder < 0, width).otherwise(0.0)
    return F.struct(F.lit(measure).alias("measure"), bin_start.alias("bin_start"))


def _correlation(measure_a: str, measure_b: str) -> Column:
    both_finite = is_finite(measure_a) & is_finite(measure_b)
    a = F.when(both_finite, F.col(measure_a))
    b = F.when(both_finite, F.col(measure_b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.struct(
        F.lit(measure_a).alias("measure_a"),
        F.lit(measure_b).alias("measure_b"),
        F.count(a).alias("readings"),
        F.when(
            (F.count(a) >= 3) & varies(a) & varies(b), finite_or_null(coefficient)
        ).alias("correlation"),
    )
