"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def matching_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of all true conditions, in argument order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def first_matching_condition_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def nulls_last_sort_key(*column_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, ascending with nulls last."""
    return F.struct(
        *(field for name in column_names for field in (F.isnull(name), F.col(name)))
    )
