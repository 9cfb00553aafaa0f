"""Exact quantiles for groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.instants import hour_start
from gaugehouse.functions.numbers import finite_or_null, is_finite
from gaugehouse.operators.hot_groups import transform_by_group_size
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.session import HOT_GROUP_ROWS
from gaugehouse.sources.scratch import materialize

# Accuracy of the percentile_approx sketch: its relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000

# A column name and the quantile to compute for it, as a fraction from 0 to 1.
Quantile = tuple[str, float]


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group, with ``extra_aggs`` and one column per named quantile.

    Quantiles use only finite values and interpolate linearly at position ``fraction * (n - 1)``.
    Spark's ``percentile`` holds a whole group in memory, so it is only used for groups known to be
    small enough.
    """

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        exprs = [
            F.percentile(finite_or_null(column), q).alias(name)
            for name, (column, q) in quantiles.items()
        ]
        return df.groupBy(*keys).agg(*extra_aggs, *exprs)

    def aggregate_hot_groups(df: DataFrame) -> DataFrame:
        return _bracketed_quantiles(df, keys, quantiles, extra_aggs)

    return transform_by_group_size(
        rows, keys, aggregate_small_groups, aggregate_hot_groups
    )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column, **value_cols: str
) -> DataFrame:
    """Compute the exact median of each column in ``value_cols`` per group, aliased to its keyword."""
    medians = {name: (column, 0.5) for name, column in value_cols.items()}
    return exact_quantiles(rows, keys, medians, *extra_aggs)


def hourly_medians(readings: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Compute the median of finite ``measure`` values per key and ``hour_start``, keeping the column name."""
    finite_df = readings.filter(is_finite(measure)).select(hour_start(), *keys, measure)
    return exact_medians(finite_df, ["hour_start", *keys], **{measure: measure})


def _bracketed_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Bracket each quantile with a sketch, then find its exact value from cumulative counts.

    Values outside a bracket collapse into two buckets and duplicate values into one, so only about
    a thousandth of a group is ever sorted.
    """
    margin = 3 / _SKETCH_ACCURACY + 2 / HOT_GROUP_ROWS.get(rows.sparkSession)

    def estimate_bracket(column: str, q: float) -> Column:
        bounds = [max(q - margin, 0.0), min(q + margin, 1.0)]
        return F.struct(
            F.percentile_approx(finite_or_null(column), bounds, _SKETCH_ACCURACY).alias(
                "ends"
            ),
            (q * (F.count(finite_or_null(column)) - 1)).alias("position"),
        )

    brackets = F.array(
        *(estimate_bracket(*quantile) for quantile in quantiles.values())
    )
    groups_df = materialize(
        rows.groupBy(*keys).agg(*extra_aggs, brackets.alias("_brackets"))
    )

    value = F.col("_value")
    bracket = F.get("_brackets", F.col("_index"))
    bucketed_value = (
        F.when(value < bracket["ends"][0], -math.inf)
        .when(value > bracket["ends"][1], math.inf)
        .otherwise(value)
    )
    values = F.array(*(finite_or_null(column) for column, _ in quantiles.values()))
    value_window = Window.partitionBy(*keys, "_index").orderBy("_value")
    counts_df = (
        null_safe_join(rows, groups_df.select(*keys, "_brackets"), keys)
        .select(*keys, "_brackets", F.posexplode(values).alias("_index", "_value"))
        .filter(value.isNotNull())
        .groupBy(
            *keys,
            "_index",
            bracket["position"].alias("_position"),
            bucketed_value.alias("_value"),
        )
        .agg(F.count("*").alias("_copies"))
        .withColumn("_at_or_below", F.sum("_copies").over(value_window))
    )

    def get_value_at_rank(rank: Column) -> Column:
        candidate = F.min(F.when(F.col("_at_or_below") > rank, value))
        return F.coalesce(
            finite_or_null(candidate),
            F.raise_error("a quantile lies outside its bracket"),
        )

    position = F.col("_position")
    low = get_value_at_rank(F.floor(position))
    high = get_value_at_rank(F.ceil(position))
    interpolated = (F.ceil(position) - position) * low + (
        position - F.floor(position)
    ) * high
    quantiles_df = (
        counts_df.groupBy(*keys, "_index", "_position")
        .agg(F.when(low == high, low).otherwise(interpolated).alias("_quantile"))
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(F.col("_index") == index, F.col("_quantile"))).alias(name)
                for index, name in enumerate(quantiles)
            )
        )
    )
    return null_safe_join(groups_df.drop("_brackets"), quantiles_df, keys, "left")
