"""Finite-value checks and deterministic rounding that is independent of summation order.

A floating-point mean at a rounding tie, such as 20.125, rounds up or down depending on how the
rows were partitioned. Published metrics therefore sum integer millionths, which is exact, and round
half away from zero with integer arithmetic. Spark's much slower decimals are reserved for very large values.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.functions.columns import as_column

# Above this magnitude, a double is no longer accurate to six decimal places.
_EXACT_ROUNDING_LIMIT = 1e9
# Millionths are split into three digits in this base, so summing billions of values does not overflow.
_BASE = 10**9
_LARGE_VALUE_THRESHOLD = _BASE**3 / 1e6
MEAN_PARTS = ("count", "low", "middle", "high", "huge")


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_where(value: Column | str, condition: Column) -> Column:
    """Aggregate: sum the values in rows matching the condition, or return 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def varies(value: Column | str) -> Column:
    """Aggregate: check whether the group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def round_metric(value: Column) -> Column:
    """Round a finite value to two decimal places, treating it as a decimal with scale 6."""
    return F.coalesce(_round_millionths(_to_millionths(value)), F.round(value, 2))


def to_mean_parts(value: Column | str) -> dict[str, Column]:
    """Split a value into the components to sum for ``mean_from_parts``. Partial sums can be re-aggregated.

    Only values with a magnitude of 1e21 or more are summed as doubles, in a separate component.
    """
    value = finite_or_null(value)
    scaled_long = _to_millionths(value)
    magnitude = F.abs(value)
    scaled_decimal = F.when(
        (magnitude >= _EXACT_ROUNDING_LIMIT) & (magnitude < _LARGE_VALUE_THRESHOLD),
        value.cast("decimal(27,6)") * 1_000_000,
    )
    return {
        "count": value.isNotNull().cast("int"),
        "low": F.coalesce(scaled_long % _BASE, (scaled_decimal % _BASE).cast("long")),
        "middle": F.coalesce(
            integer_divide(scaled_long, _BASE),
            integer_divide(scaled_decimal, _BASE) % _BASE,
        ),
        "high": integer_divide(scaled_decimal, _BASE**2),
        "huge": F.when(magnitude >= _LARGE_VALUE_THRESHOLD, value / 2.0**64),
    }


def mean_from_parts(sums: Mapping[str, Column]) -> Column:
    """Compute the mean to two decimal places from ``to_mean_parts`` sums, or null if no value was finite."""
    count = F.nullif(sums["count"], F.lit(0))
    low = sums["low"]
    middle = sums["middle"]
    high = sums["high"]
    digits = [
        F.zeroifnull(digit).cast("decimal(19,0)") for digit in (low, middle, high)
    ]
    total = digits[0] + (digits[1] + digits[2] * _BASE) * _BASE
    biased_total = total + F.when(total < 0, -5_000).otherwise(5_000) * count
    decimal_mean = (
        (biased_total - biased_total % (10_000 * count)) / (1_000_000 * count)
    ).cast("double")
    fits_in_long = (
        high.isNull() & sums["huge"].isNull() & (F.abs(middle) + count < _BASE)
    )
    fast_path_mean = _round_millionths(integer_divide(middle * _BASE + low, count))
    return F.when(fits_in_long, fast_path_mean).otherwise(
        decimal_mean + F.zeroifnull(sums["huge"]) / count * 2.0**64
    )


def rounded_mean(value: Column | str) -> Column:
    """Aggregate: compute the exact mean of the finite values at decimal scale 6, rounded to two places."""
    return mean_from_parts(
        {name: F.sum(part) for name, part in to_mean_parts(value).items()}
    )


def rounded_percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total``, rounded exactly to two decimal places, or null if ``total`` is 0."""
    scaled = count.cast("decimal(20,0)") * (100 * 1_000_000)
    return _round_millionths(integer_divide(scaled, F.nullif(total, F.lit(0))))


def _to_millionths(value: Column) -> Column:
    scaled = value * 1e6
    rounded = F.rint(scaled)
    # Only values with more than six decimal places can be near a rounding tie and need the decimal cast.
    decimal_fallback = (value.cast("decimal(18,6)") * 1_000_000).cast("long")
    millionths = F.when(F.abs(scaled - rounded) < 0.25, rounded.cast("long")).otherwise(
        decimal_fallback
    )
    return F.when(F.abs(value) < _EXACT_ROUNDING_LIMIT, millionths)


def _round_millionths(millionths: Column) -> Column:
    rounding_offset = F.when(millionths < 0, -5_000).otherwise(5_000)
    return integer_divide(millionths + rounding_offset, 10_000) / 100
