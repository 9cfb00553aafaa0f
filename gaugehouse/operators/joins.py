"""Joins on nullable keys.

These joins use no broadcast hints. Spark broadcasts a side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles, and adaptive query execution splits
skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match only other null keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates``, plus the ``existing`` rows whose key is not in ``updates``."""
    return null_safe_join(existing, updates, keys, "left_anti").unionByName(updates)
