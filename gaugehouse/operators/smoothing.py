"""Exponential smoothing of irregular series, using running sums instead of a row-by-row recurrence."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.instants import (
    floor_timestamp,
    to_micros,
    micros_between,
    periods_since_epoch,
)
from gaugehouse.operators.series import with_time_slices

# Weights grow by a factor of 2 ** 256 within an era (the rescaling period). This is far from overflow,
# but so far beyond a double's 53-bit precision that values more than one era old cannot affect the result.
_HALF_LIVES_PER_ERA = 256
_TOTALS = {"_weighted": F.sum, "_weight": F.sum, "_least": F.min, "_greatest": F.max}


def with_decayed_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    half_life: timedelta,
    output_col: str,
) -> DataFrame:
    """Add an exponentially weighted moving average (EWMA) whose weights halve every ``half_life``.

    Decaying old weights is equivalent to growing new ones, which makes the mean a ratio of two
    running sums. To avoid overflow, weights reset to 1 in every era, and the previous era's totals
    are rescaled to match. As in ``with_running_aggregates``, rows are sorted only within slices,
    each prefixed with a carry-in row that holds the preceding totals.
    """
    era_length = _HALF_LIVES_PER_ERA * half_life
    weight = F.pow(
        2.0,
        micros_between(floor_timestamp(time_col, era_length), time_col)
        / to_micros(half_life),
    )
    weighted_df = with_time_slices(df, keys, time_col).withColumns(
        {
            "_era": periods_since_epoch(time_col, era_length),
            "_weighted": weight * F.col(value_col),
            "_weight": weight,
            "_least": F.col(value_col),
            "_greatest": F.col(value_col),
        }
    )
    slice_totals_df = weighted_df.groupBy(*keys, "_era", "_slice").agg(
        *(agg_func(column).alias(column) for column, agg_func in _TOTALS.items())
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_era", "_slice")
        .orderBy(F.asc_nulls_first(time_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Clamp the mean: rounding errors could push the mean of equal values slightly outside their range.
    mean = F.greatest(
        "_least", F.least("_greatest", F.col("_weighted") / F.col("_weight"))
    )
    return (
        weighted_df.unionByName(
            _carry_forward_totals(slice_totals_df, keys), allowMissingColumns=True
        )
        .withColumns(
            {
                column: agg_func(column).over(cumulative_window)
                for column, agg_func in _TOTALS.items()
            }
        )
        .filter(F.isnotnull(time_col))
        .select(*df.columns, mean.alias(output_col))
    )


def _carry_forward_totals(slice_totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each slice's totals with those of all preceding slices, rescaled to its era."""
    key_window = Window.partitionBy(*keys).orderBy("_era", "_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    era_window = Window.partitionBy(*keys, "_era").orderBy("_slice")
    is_consecutive_era = F.lag("_era").over(key_window) == F.col("_era") - 1
    sum_cols = ("_weighted", "_weight")

    def rescale_previous_era(column: str) -> Column:
        scaled = F.lag(f"{column}_in_era").over(key_window) * 2.0**-_HALF_LIVES_PER_ERA
        return F.when(is_consecutive_era, scaled).otherwise(0.0)

    def compute_carry_in(column: str) -> Column:
        current_era_sum = F.lag(f"{column}_in_era", default=0.0).over(era_window)
        return F.first(f"{column}_inherited").over(era_window) + current_era_sum

    return (
        slice_totals_df.withColumns({"_least": F.min("_least").over(preceding_window)})
        .withColumns({"_greatest": F.max("_greatest").over(preceding_window)})
        .withColumns(
            {f"{column}_in_era": F.sum(column).over(era_window) for column in sum_cols}
        )
        .withColumns(
            {f"{column}_inherited": rescale_previous_era(column) for column in sum_cols}
        )
        .withColumns({column: compute_carry_in(column) for column in sum_cols})
        .select(slice_totals_df.columns)
    )
