"""Ordered computations over long series: running aggregates, runs and spans.

A window partitioned only by sensor is prone to skew: the busiest sensor ends up in one task. These
operators split each series into slices of one hour, or less for hot slices, and sort rows only within
a slice. State is passed between slices in one or two summary rows per slice, so the step that
covers a whole series processes only those rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugehouse.functions.columns import as_column
from gaugehouse.functions.instants import (
    MICROSECOND,
    SECOND,
    floor_timestamp,
    to_micros,
    micros_between,
)
from gaugehouse.operators.hot_groups import find_hot_keys
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.session import HOT_GROUP_ROWS, SLICE_SECONDS, task_count_for_rows

# Number of sub-slices a hot slice is split into per iteration.
_SPLITS_PER_SLICE = 240

# An aggregate that can be applied to its own partial results: F.sum, F.min or F.max.
MergeableAggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row of a series."""

    combine: MergeableAggregate
    value: Column | str
    backwards: bool = False
    includes_row: bool = False


def cumulative(agg_func: MergeableAggregate, value: Column | str) -> RunningAggregate:
    """Define an aggregate over the current row and all preceding rows."""
    return RunningAggregate(agg_func, value, includes_row=True)


def before(agg_func: MergeableAggregate, value: Column | str) -> RunningAggregate:
    """Define an aggregate over all preceding rows. ``F.max`` of a timestamp-first struct gives the previous row."""
    return RunningAggregate(agg_func, value)


def after(agg_func: MergeableAggregate, value: Column | str) -> RunningAggregate:
    """Define an aggregate over all following rows. ``F.min`` of a timestamp-first struct gives the next row."""
    return RunningAggregate(agg_func, value, backwards=True)


def with_time_slices(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``_slice``, the start of the time slice that contains each row within its key's series.

    Rows are counted per slice, and slices too large for one task are split repeatedly as needed.
    """
    width = SLICE_SECONDS.get(rows.sparkSession) * SECOND
    max_rows = HOT_GROUP_ROWS.get(rows.sparkSession)
    rows = rows.withColumn("_slice", floor_timestamp(time_col, width))
    slice_keys = [*keys, "_slice"]
    while (
        width > MICROSECOND
        and (hot_slices_df := find_hot_keys(rows, slice_keys, max_rows)) is not None
    ):
        width = max(width // _SPLITS_PER_SLICE, MICROSECOND)
        refined_slice = F.greatest(
            "_slice", F.when(F.col("_crowded"), floor_timestamp(time_col, width))
        )
        flagged_df = null_safe_join(
            rows, hot_slices_df.withColumn("_crowded", F.lit(True)), slice_keys, "left"
        )
        rows = flagged_df.withColumn("_slice", refined_slice).drop("_crowded")
    return rows


def offset_slice(offset: Column | str) -> Column:
    """Return the slice index for a topic offset. Each slice covers 65,536 offsets."""
    return F.shiftright(offset, 16)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_col: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``order_by``. Null values are skipped.

    The first sort column is the position; the others break ties in ascending order, regardless of
    direction. ``slice_col`` must be non-decreasing in the position, and defaults to its time slice.
    A carry-in row with the aggregate of the preceding slices is prepended to each slice. The input
    is read again to build these rows, but shuffled only once.
    """
    rows = (
        with_time_slices(rows, keys, order_by[0])
        if slice_col is None
        else rows.withColumn("_slice", slice_col)
    )
    input_cols = {name: as_column(spec.value) for name, spec in aggregates.items()}
    rows = rows.withColumns({"_is_row": F.lit(True), **input_cols})

    def build_sort_order(
        spec: RunningAggregate, columns: Sequence[str]
    ) -> list[Column]:
        return [
            F.desc(columns[0]) if spec.backwards else F.asc(columns[0]),
            *map(F.asc, columns[1:]),
        ]

    def build_carry_window(spec: RunningAggregate) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(*build_sort_order(spec, ["_slice"]))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def build_slice_window(spec: RunningAggregate) -> WindowSpec:
        window = Window.partitionBy(*keys, "_slice").orderBy(
            "_is_row", *build_sort_order(spec, order_by)
        )
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if spec.includes_row else -1
        )

    def aggregate_over(
        build_window: Callable[[RunningAggregate], WindowSpec],
    ) -> dict[str, Column]:
        return {
            name: spec.combine(name).over(build_window(spec))
            for name, spec in aggregates.items()
        }

    carry_df = (
        rows.groupBy(*keys, "_slice")
        .agg(*(spec.combine(name).alias(name) for name, spec in aggregates.items()))
        .withColumns({"_is_row": F.lit(False), **aggregate_over(build_carry_window)})
    )
    return (
        rows.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(aggregate_over(build_slice_window))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: int,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over the preceding ``window_size`` rows, dropping rows without a full window.

    A window may span any number of slices, so rows are numbered within their series and regrouped
    into fixed-size blocks, each prefixed with a copy of the previous block's last rows.
    """
    block_size = 100 * window_size
    numbered_df = with_running_aggregates(
        rows, keys, [time_col], _number=cumulative(F.sum, F.lit(1))
    )
    primary_block = F.floor(F.col("_number") / block_size)
    overlap_block = F.floor((F.col("_number") + window_size) / block_size)
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_number")
        .rowsBetween(-window_size, -1)
    )
    return (
        numbered_df.withColumn(
            "_block", F.explode(F.sequence(primary_block, overlap_block))
        )
        .withColumns(
            {
                name: aggregate.over(trailing_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter((F.col("_block") == primary_block) & (F.col("_number") > window_size))
        .drop("_number", "_block")
    )


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    time_col: str = "timestamp",
    summaries: Mapping[str, tuple[MergeableAggregate, Column | str]] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``label_cols`` (gaps and islands).

    Label comparison is null-safe, and timestamps must be unique within a key. Each run has its keys and
    labels, ``first_at``, ``last_at``, ``readings``, the ``summaries``, and ``next_run``: a struct of the
    next run's ``first_at`` and labels. ``keep`` filters runs and is applied as early as possible.

    The number of tasks is based on the row count. Spark would size them by shuffle bytes, but
    sorting the rows takes over ten times as much memory.
    """
    summaries = {
        "first_at": (F.min, time_col),
        "last_at": (F.max, time_col),
        "readings": (F.sum, F.lit(1)),
        **(summaries or {}),
    }
    keep = F.lit(True) if keep is None else keep
    label = F.struct(*label_cols)
    spark = rows.sparkSession
    num_tasks = task_count_for_rows(spark, rows.count())

    def repartition_for_sort(df: DataFrame, partition_col: str) -> DataFrame:
        if num_tasks <= 1:
            return df
        return df.repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism), *keys, partition_col
        )

    def has_label_changed(window: WindowSpec) -> Column:
        return ~label.eqNullSafe(F.lag(label).over(window))

    def running_count_if(flag_col: str, window: WindowSpec) -> Column:
        return F.count_if(flag_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    segments_df = (
        with_time_slices(rows, keys, time_col)
        .transform(repartition_for_sort, "_slice")
        .withColumns(
            {
                "_starts": has_label_changed(slice_window),
                "_ends_slice": F.lead(time_col).over(slice_window).isNull(),
                "_next": F.lead(
                    F.struct(F.col(time_col).alias("first_at"), *label_cols)
                ).over(slice_window),
            }
        )
        .withColumn("_piece", running_count_if("_starts", slice_window))
        .groupBy(*keys, "_slice", "_piece", *label_cols)
        .agg(
            F.bool_or("_ends_slice").alias("_ends_slice"),
            F.max("_next").alias("_next"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in summaries.items()
            ),
        )
    )

    # Only the first and last segment of a slice can belong to a longer run. They are merged in one window
    # partition per key, while interior segments are already complete runs and stay partitioned by slice.
    is_boundary = (F.col("_piece") == 1) | F.col("_ends_slice")
    scope_window = Window.partitionBy(*keys, "_scope").orderBy("first_at")
    next_segment = F.lead(F.struct("first_at", *label_cols)).over(scope_window)
    return (
        segments_df.filter(is_boundary | keep)
        .withColumn("_scope", F.when(~is_boundary, F.col("_slice")))
        .transform(repartition_for_sort, "_scope")
        .withColumns(
            {
                "_starts": (F.col("_piece") > 1) | has_label_changed(scope_window),
                "_next": F.when(F.col("_ends_slice"), next_segment).otherwise(
                    F.col("_next")
                ),
            }
        )
        .withColumn("_run", running_count_if("_starts", scope_window))
        .groupBy(*keys, "_scope", "_run", *label_cols)
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in summaries.items()),
            F.max_by("_next", "first_at").alias("next_run"),
        )
        .filter(keep)
        .drop("_scope", "_run")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    **summaries: MergeableAggregate,
) -> DataFrame:
    """Merge each key's intervals (``first_at``, ``last_at``) that overlap or are at most ``gap`` apart.

    A single reading also counts as a span. Spans that start in the same time bucket of length ``gap``
    always merge, so they are pre-aggregated before the shuffle to at most one row per key and bucket.
    """
    summaries = {"first_at": F.min, "last_at": F.max, **summaries}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in summaries.items()]
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, floor_timestamp("first_at", gap))
        .agg(*agg_exprs)
        .withColumn(
            "_starts", micros_between(max_previous_end, "first_at") > to_micros(gap)
        )
        .withColumn("_span", F.count_if("_starts").over(key_window))
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )
