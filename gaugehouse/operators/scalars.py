"""Collect scalar aggregates as literals to enable predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly compute a timestamp aggregate and return it as a literal, which is null for empty input."""
    (epoch_micros,) = df.agg(F.unix_micros(aggregate)).first()
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))
