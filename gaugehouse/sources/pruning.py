"""Filters and reader options for pruning irrelevant stored rows during a scan."""

import heapq
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.instants import HOUR, periods_since_epoch
from gaugehouse.session import BROADCAST_KEYS

# With many more ranges, the filter exceeds the JVM's compilation limit and scans run 7x slower.
_MAX_RANGES = 12

# Columns or expressions on which a stored row must match a row in the batch.
MatchKeys = Sequence[Column | str]


class TimeCoverage:
    """The time ranges covered by a batch, used to prune reads of stored rows.

    ``spans`` has one entry per non-empty ``hour``, with its row count and its ``first`` and ``last``
    timestamps in epoch microseconds.
    """

    def __init__(self, batch: DataFrame, time: str, *extra_group_cols: Column) -> None:
        self._batch = batch.filter(F.isnotnull(time))
        self._time = time
        self._hour = periods_since_epoch(time, HOUR)
        epoch_micros = F.unix_micros(time)
        self.spans = (
            self._batch.groupBy(self._hour.alias("hour"), *extra_group_cols)
            .agg(
                F.count("*").alias("rows"),
                F.min(epoch_micros).alias("first"),
                F.max(epoch_micros).alias("last"),
            )
            .collect()
        )

    def narrow(self, stored_df: DataFrame, match_keys: MatchKeys = ()) -> DataFrame:
        """Return a superset of the stored rows that fall in a span and match the batch on ``match_keys``.

        A few late readings can touch every hour of a week, and a join would shuffle that whole
        week. Instead, a bounded number of key hashes from the sparse hours are broadcast and used
        to filter those hours during the scan.
        """
        if not match_keys:
            return stored_df.filter(self._in_spans())
        is_dense_hour = self._hour.isin(self._crowded_hours())
        key_hash = F.xxhash64(*match_keys)
        key_hashes_df = F.broadcast(self._batch.filter(~is_dense_hour).select(key_hash))
        return stored_df.filter(self._in_spans()).filter(
            is_dense_hour | key_hash.isin(key_hashes_df)
        )

    def _in_spans(self) -> Column:
        """Build a predicate from a few simple range checks, so file statistics can be used for data skipping."""
        ranges = coalesce_ranges(
            ((span.first, span.last) for span in self.spans), _MAX_RANGES
        )
        predicates = (
            F.expr(
                f"`{self._time}` BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            )
            for start, end in ranges
        )
        return reduce(operator.or_, predicates, F.lit(False))

    def _crowded_hours(self) -> list[int]:
        """Return the hours that do not fit within the broadcast key limit, taking the sparsest hours first."""
        max_keys = BROADCAST_KEYS.get(self._batch.sparkSession)
        spans = sorted(self.spans, key=lambda span: (span.rows, span.hour))
        cumulative_counts = accumulate(span.rows for span in spans)
        return [
            span.hour
            for span, key_count in zip(spans, cumulative_counts, strict=True)
            if key_count > max_keys
        ]


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge disjoint ranges into at most ``max_ranges`` by closing the smallest gaps."""
    ranges = sorted(ranges)
    if not ranges:
        return []
    gaps = ((end, start) for (_, end), (start, _) in pairwise(ranges))
    largest_gaps = sorted(
        heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [ranges[0][0], *(start for _, start in largest_gaps)]
    ends = [*(end for end, _ in largest_gaps), ranges[-1][1]]
    return list(zip(starts, ends, strict=True))
