"""Incrementally maintained views over a stream that accept arbitrarily late data.

Spark's stateful operators need a watermark to bound their state, and drop rows that arrive behind
it. These views store their state in a ledger table instead. Each micro-batch merges its partial
aggregates into the ledger, and only the affected periods are recomputed. A batch therefore reads
one entry per key in its own periods, regardless of how many batches preceded it. Each entry records
the last batch merged into its period, which makes batch replays idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugehouse.functions.instants import floor_timestamp, shift_timestamp
from gaugehouse.schemas import STRING, schema_of
from gaugehouse.session import cached
from gaugehouse.sources.layouts import ByPeriod, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.streaming.runner import Batch, StreamRun


@dataclass(frozen=True)
class Step:
    """A transformation, its output schema, and the time column used to partition its output."""

    apply: Callable[[DataFrame], DataFrame]
    schema: StructType
    time: str


class IncrementalView:
    """A materialized view under ``path`` that applies ``derive`` to the ``pre_aggregate`` output of all batches.

    ``combine`` merges ledger entries into the fewest that produce the same derived rows.

    A derived row at time t may depend on entries from t to t + ``lookahead`` and on other entries
    in the same ``period``. Each period is a partition that is rewritten in full, so use shorter
    periods for higher data volumes. The period cannot change once the view is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pre_aggregate: Step,
        combine: Callable[[DataFrame], DataFrame],
        derive: Step,
        period: timedelta,
        lookahead: timedelta = timedelta(0),
    ) -> None:
        if lookahead > period:
            raise ValueError(f"the period must be at least {lookahead}")
        self._summarize = pre_aggregate
        self._fold = combine
        self._derive = derive
        self._period, self._lookahead = period, lookahead
        ledger_layout = Layout(
            schema_of(pre_aggregate.schema, last_batch=STRING),
            ByPeriod(pre_aggregate.time, period),
        )
        self._ledger = ParquetTable(spark, f"{path}/ledger", ledger_layout)
        self._table = ParquetTable(
            spark, f"{path}/table", Layout(derive.schema, ByPeriod(derive.time, period))
        )

    def start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that keeps the view up to date."""
        self._table.prepare()
        return run.to_handler(stream, self.update)

    def read(self) -> DataFrame:
        """Return the current contents of the view."""
        return self._table.read()

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Merge a micro-batch into the ledger and recompute the affected periods."""
        time_col = self._summarize.time
        with cached(self._summarize.apply(batch_df)) as entries:
            self._enter(entries, F.lit(batch.label))
            affected_periods = self._periods(entries, time_col, -self._lookahead)
            input_periods = (
                self._periods(affected_periods, time_col, self._period)
                if self._lookahead
                else affected_periods
            )
            derived_df = self._derive.apply(
                self._ledger.read_partitions_of(input_periods)
            )
            if self._lookahead:
                in_period = floor_timestamp(self._derive.time, self._period) == F.col(
                    "_touched"
                )
                derived_df = derived_df.join(
                    affected_periods.toDF("_touched"), in_period, "left_semi"
                )
            self._table.replace_partitions(derived_df)

    def _enter(self, entries: DataFrame, batch_label: Column) -> None:
        def merge_entries(stored_df: DataFrame) -> DataFrame:
            return self._fold(
                stored_df.drop("last_batch").unionByName(entries)
            ).withColumn("last_batch", batch_label)

        if (
            self._ledger.read_partitions_of(entries)
            .filter(F.col("last_batch") == batch_label)
            .isEmpty()
        ):
            self._ledger.revise_partitions(entries, merge_entries)

    def _periods(self, df: DataFrame, time_col: str, offset: timedelta) -> DataFrame:
        timestamps = [F.col(time_col), shift_timestamp(time_col, offset)]
        period_starts = F.array(
            *(floor_timestamp(timestamp, self._period) for timestamp in timestamps)
        )
        return df.select(F.explode(period_starts).alias(time_col)).distinct()
