"""Row deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.columns import nulls_last_sort_key


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row when sorted by ``order_by`` ascending, nulls last.

    The remaining columns break ties, so a retried task picks the same row. Partial aggregation
    reduces each task's duplicates to one row per key before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    first_rows = df.groupBy(*keys).agg(
        F.min(nulls_last_sort_key(*order_by, *tiebreakers)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(df.columns)
