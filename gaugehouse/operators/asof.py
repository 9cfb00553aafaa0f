"""As-of joins: match each row to the values in effect at its timestamp, or to its neighbours in time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.hot_groups import find_hot_keys, split_by_keys
from gaugehouse.operators.series import (
    after,
    before,
    cumulative,
    with_running_aggregates,
)

# The range join compares a row with every change for its key, so it is only used up to this many changes.
MAX_RANGE_JOIN_CHANGES = 64


def asof_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], time_col: str = "timestamp"
) -> DataFrame:
    """Add each value column of ``changes``, taking its maximum for the key as of the row's timestamp.

    Most keys have few changes. These become validity intervals for a range join, which needs no sort
    or shuffle of ``df`` if Spark can broadcast them. For hot keys, the changes are instead unioned with
    the row timestamps into one series, so the cost never grows with the product of the two row counts.
    """
    changes = changes.dropna(subset=[*keys, time_col])
    hot_keys = find_hot_keys(changes, keys, MAX_RANGE_JOIN_CHANGES)
    if hot_keys is None:
        return _asof_via_range_join(df, changes, keys, time_col)
    (regular_df, hot_df), (regular_changes, hot_changes) = split_by_keys(
        df, hot_keys
    ), split_by_keys(changes, hot_keys)
    regular_result = _asof_via_range_join(regular_df, regular_changes, keys, time_col)
    return regular_result.unionByName(
        _asof_via_running_max(hot_df, hot_changes, keys, time_col)
    )


def with_neighbours(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    time_col: str = "timestamp",
) -> DataFrame:
    """Add ``before`` and ``after``: the nearest earlier and later rows of ``lookup_df``.

    Neighbours share the row's key and may be any distance away, but exact timestamp matches are excluded.
    Both inputs are unioned into one time-sliced series, which avoids a pairwise join.
    """
    packed = lookup_df.select(
        *keys,
        time_col,
        F.struct(time_col, *_value_columns(lookup_df, keys, time_col)).alias("_mark"),
    )
    combined = df.unionByName(packed, allowMissingColumns=True).withColumn(
        "_is_mark", F.isnotnull("_mark")
    )
    neighbour_aggs = {"before": before(F.max, "_mark"), "after": after(F.min, "_mark")}
    aggregated = with_running_aggregates(
        combined, keys, [time_col, "_is_mark"], **neighbour_aggs
    )
    return aggregated.filter("NOT _is_mark").select(*df.columns, *neighbour_aggs)


def _value_columns(df: DataFrame, keys: Sequence[str], time_col: str) -> list[str]:
    return [name for name in df.columns if name not in (*keys, time_col)]


def _asof_via_range_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    value_cols = _value_columns(changes, keys, time_col)
    window = Window.partitionBy(*keys).orderBy(time_col)
    # Changes with the same timestamp get identical values, and all but one get an empty interval.
    intervals = changes.select(
        *(F.col(key).alias(f"_period_{key}") for key in keys),
        F.col(time_col).alias("_from"),
        F.lead(time_col).over(window).alias("_until"),
        *(F.max(name).over(window).alias(name) for name in value_cols),
    )
    join_conditions = [
        *(F.col(key) == F.col(f"_period_{key}") for key in keys),
        F.col(time_col) >= F.col("_from"),
        F.isnull("_until") | (F.col(time_col) < F.col("_until")),
    ]
    return df.join(intervals, join_conditions, "left").select(*df.columns, *value_cols)


def _asof_via_running_max(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    join_keys = [*keys, time_col]
    max_aggs = {
        name: cumulative(F.max, name)
        for name in _value_columns(changes, keys, time_col)
    }
    # Deduplicate the lookups, or many duplicates of one row would all land in a single slice.
    lookups = (
        df.select(join_keys).dropna().distinct().withColumn("_is_asked", F.lit(True))
    )
    combined = lookups.unionByName(
        changes.withColumn("_is_asked", F.lit(False)), allowMissingColumns=True
    )
    asof_values = with_running_aggregates(
        combined, keys, [time_col, "_is_asked"], **max_aggs
    ).filter("_is_asked")
    return df.join(asof_values, join_keys, "left").select(*df.columns, *max_aggs)
