"""Declarative data quality rules for readings, compiled to column expressions."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.functions.columns import (
    first_matching_condition_name,
    matching_condition_names,
)
from gaugehouse.functions.instants import DAY, MINUTE, to_micros, micros_between
from gaugehouse.functions.numbers import finite_or_null, is_finite
from gaugehouse.schemas import STATUSES

# Inclusive physical limits of the validated measures, in percent, hPa and pH units.
LIMITS = {"humidity": (0.0, 100.0), "pressure": (800.0, 1100.0), "ph": (0.0, 14.0)}

# Maximum tolerated sensor clock skew, ahead of and behind the arrival time.
MAX_CLOCK_LEAD = 5 * MINUTE
MAX_CLOCK_LAG = 7 * DAY


@dataclass(frozen=True)
class Required:
    """The column must not be null."""

    column: str

    def passes(self) -> Column:
        return F.isnotnull(self.column)


@dataclass(frozen=True)
class InRange:
    """The column must be finite and within ``[low, high]``. Null passes only if ``optional`` is set."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    optional: bool = False

    def passes(self) -> Column:
        in_range = is_finite(self.column) & F.col(self.column).between(
            self.low, self.high
        )
        return F.coalesce(in_range, F.lit(self.optional))


@dataclass(frozen=True)
class OneOf:
    """The column must equal one of the allowed strings."""

    column: str
    allowed: Sequence[str]

    def passes(self) -> Column:
        return F.coalesce(F.col(self.column).isin(*self.allowed), F.lit(False))


Rule = Required | InRange | OneOf


class RuleSet:
    """An ordered set of rules, one per column. Each rule evaluates to true or false, never null."""

    def __init__(self, *rules: Rule) -> None:
        self.rules = {rule.column: rule for rule in rules}

    def including(self, *rules: Rule) -> "RuleSet":
        """Return a copy with ``rules`` added, replacing any existing rules for the same columns."""
        return RuleSet(*self.rules.values(), *rules)

    def with_limits(self, column: str, **limits: float) -> "RuleSet":
        """Return a copy that overrides the ``low`` or ``high`` limit of one column."""
        return self.including(
            replace(self.rules.get(column, InRange(column)), **limits)
        )

    def passes(self) -> Column:
        """Return whether the row passes every rule."""
        return reduce(operator.and_, (rule.passes() for rule in self.rules.values()))

    def reasons(self) -> Column:
        """Return the names of the columns that fail validation, in rule order."""
        return matching_condition_names(
            **{column: ~rule.passes() for column, rule in self.rules.items()}
        )


# Minimum requirements for silver: a non-null key and physically possible values.
BASIC_RULES = RuleSet(
    Required("sensor_id"),
    Required("timestamp"),
    *(InRange(measure, *limits) for measure, limits in LIMITS.items()),
)
# The full producer data contract, as far as it can be validated on a parsed row.
STRICT_RULES = BASIC_RULES.including(
    InRange("temperature"), Required("location"), OneOf("status", STATUSES)
)


def is_not_future_dated(arrival_column: str = "_processed_at") -> Column:
    """Return whether the event time is at most ``MAX_CLOCK_LEAD`` after the arrival time."""
    return micros_between(arrival_column, "timestamp") <= to_micros(MAX_CLOCK_LEAD)


def is_within_clock_skew(arrival_column: str = "_processed_at") -> Column:
    """Return whether the event time is within the tolerated clock skew of the arrival time."""
    return micros_between(arrival_column, "timestamp").between(
        -to_micros(MAX_CLOCK_LAG), to_micros(MAX_CLOCK_LEAD)
    )


def is_active() -> Column:
    """Return whether the sensor's status is active."""
    return F.col("status") == "active"


def is_unhealthy() -> Column:
    """Return whether the sensor is degraded or offline. An unknown status is neither active nor unhealthy."""
    return F.col("status").isin("degraded", "offline")


def temperature_breach_side(column: str = "temperature") -> Column:
    """Return 'low' for a temperature below ``low_limit``, 'high' above ``high_limit``, otherwise null.

    Null and non-finite limits are ignored.
    """
    return first_matching_condition_name(
        low=F.col(column) < finite_or_null("low_limit"),
        high=F.col(column) > finite_or_null("high_limit"),
    )
