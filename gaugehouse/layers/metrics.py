"""Declarative gold metric definitions: the statistics to compute for each measure.

Metrics are computed in two steps: partial aggregates (totals), which can be merged within a group,
are then finalised into rounded values. Non-finite values are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gaugehouse.functions.numbers import (
    MEAN_PARTS,
    finite_or_null,
    mean_from_parts,
    to_mean_parts,
    round_metric,
)
from gaugehouse.operators.series import MergeableAggregate
from gaugehouse.schemas import DOUBLE, GOLD_COUNTS, LONG, STATUSES, event_schema_of

STATISTICS = ("count", "avg", "min", "max")


def metric_column(measure: str, statistic: str) -> tuple[str, DataType]:
    """Return the gold column name and data type for a statistic of a measure."""
    if statistic not in STATISTICS:
        raise ValueError(f"a statistic is one of {STATISTICS}, not {statistic!r}")
    return (
        (f"{measure}_count", LONG)
        if statistic == "count"
        else (f"{statistic}_{measure}", DOUBLE)
    )


def status_metrics() -> list[Column]:
    """Return aggregate expressions for the total reading count and the count per known status."""
    status_counts = (
        F.count_if(F.col("status") == status).alias(f"{status}_count")
        for status in STATUSES
    )
    return [F.count("*").alias("event_count"), *status_counts]


@dataclass(frozen=True)
class Metrics:
    """The ``statistics`` to compute per measure, in addition to the reading counts gold always includes."""

    statistics: Mapping[str, Sequence[str]]

    @classmethod
    def between(
        cls, readings_schema: StructType, gold_schema: StructType | None
    ) -> "Metrics":
        """Return the metrics computable from ``readings_schema``, limited to those in ``gold_schema`` if given."""
        measures = (
            field.name
            for field in event_schema_of(readings_schema)
            if field.dataType == DOUBLE
        )
        return cls(
            {
                m: [
                    s
                    for s in STATISTICS
                    if not gold_schema or metric_column(m, s)[0] in gold_schema.names
                ]
                for m in measures
            }
        )

    def totals(self) -> list[Column]:
        """Return expressions that compute partial aggregates from readings."""
        return [
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in self._parts().items()
            ),
            *status_metrics(),
        ]

    def merged(self) -> list[Column]:
        """Return expressions that merge partial aggregates. The result can be merged again."""
        agg_funcs = {
            name: agg_func for name, (agg_func, _) in self._parts().items()
        } | dict.fromkeys(GOLD_COUNTS, F.sum)
        return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def finished(self) -> list[Column | str]:
        """Return the final gold columns, computed from a row of partial aggregates."""
        return [*(_finalise_metric(*metric) for metric in self._each()), *GOLD_COUNTS]

    def _each(self) -> list[tuple[str, str]]:
        return [
            (measure, statistic)
            for measure, statistics in self.statistics.items()
            for statistic in statistics
        ]

    def _parts(self) -> dict[str, tuple[MergeableAggregate, Column]]:
        return {
            name: part
            for metric in self._each()
            for name, part in _partial_aggregates(*metric).items()
        }


# Cached because these expressions take hundreds of JVM calls to build and every refresh reuses them.
@cache
def _partial_aggregates(
    measure: str, statistic: str
) -> dict[str, tuple[MergeableAggregate, Column]]:
    if statistic in ("min", "max"):
        return {
            f"{statistic}_{measure}": (
                F.min if statistic == "min" else F.max,
                finite_or_null(measure),
            )
        }
    return {
        f"{measure}_{name}": (F.sum, part)
        for name, part in to_mean_parts(measure).items()
    }


@cache
def _finalise_metric(measure: str, statistic: str) -> Column:
    name, _ = metric_column(measure, statistic)
    if statistic == "avg":
        return mean_from_parts(
            {part: F.col(f"{measure}_{part}") for part in MEAN_PARTS}
        ).alias(name)
    return (
        F.zeroifnull(name) if statistic == "count" else round_metric(F.col(name))
    ).alias(name)
