"""Skew handling: separate groups that fit in one task from hot groups that must be distributed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.joins import null_safe_join
from gaugehouse.session import HOT_GROUP_ROWS, cached
from gaugehouse.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows as a materialized table, or ``None`` if there are none."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    with cached(
        group_sizes.filter(F.col("_rows") > max_rows).select(*keys)
    ) as hot_keys:
        return materialize(hot_keys) if hot_keys.count() else None


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(unmatched, matched)`` rows by whether their key appears in ``keys_df``."""
    keys = keys_df.columns
    return null_safe_join(df, keys_df, keys, "left_anti"), null_safe_join(
        df, keys_df, keys, "left_semi"
    )


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], in_one_task: Transform, spread: Transform
) -> DataFrame:
    """Apply one of two equivalent transforms to each group based on its row count, and union the results.

    ``in_one_task`` receives groups of at most ``spark.gaugehouse.hotGroupRows`` rows and may hold a
    whole group in memory. ``spread`` receives the larger groups, and is only planned if there are any.
    """
    hot_keys = find_hot_keys(df, keys, HOT_GROUP_ROWS.get(df.sparkSession))
    if hot_keys is None:
        return in_one_task(df)
    regular_df, hot_df = split_by_keys(df, hot_keys)
    return in_one_task(regular_df).unionByName(spread(hot_df))
