"""Table layouts: schema, key and partitioning scheme.

Each scheme provides the ``types`` and ``values`` of its partition columns, and a ``cluster`` expression
that groups rows into write tasks. Time-based schemes also map a timestamp to its partition path
with ``folder_at``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from gaugehouse.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    as_utc,
    floor_timestamp,
    periods_since_epoch,
    period_start,
    to_utc_date,
    format_utc_timestamp,
)
from gaugehouse.schemas import BRONZE, GOLD, GOLD_KEY, LONG, READING_KEY, SILVER, STRING

_MINUTES_PER_DAY = DAY // MINUTE


@dataclass(frozen=True)
class ByDay:
    """Partition by the UTC date of a time column, with subpartitions of ``minutes`` if less than a day.

    Rewrites and file listings operate on leaf partitions.
    """

    time: str
    minutes: int = _MINUTES_PER_DAY

    def __post_init__(self) -> None:
        if self.minutes < 1 or _MINUTES_PER_DAY % self.minutes:
            raise ValueError(
                f"a day cannot be cut into folders of {self.minutes} minutes"
            )

    @property
    def types(self) -> dict[str, DataType]:
        return {"event_day": DateType()} | (
            {"time_of_day": STRING} if self.minutes < _MINUTES_PER_DAY else {}
        )

    def values(self) -> dict[str, Column]:
        minute = F.pmod(
            periods_since_epoch(self.time, self.minutes * MINUTE) * self.minutes,
            F.lit(_MINUTES_PER_DAY),
        )
        time_of_day = F.lpad(
            (F.floor(minute / 60) * 100 + minute % 60).cast("string"), 4, "0"
        )
        return dict(
            zip(self.types, (to_utc_date(self.time), time_of_day), strict=False)
        )

    def cluster(self) -> Column:
        return floor_timestamp(self.time, HOUR)

    def folder_at(self, timestamp: datetime) -> str:
        start = period_start(timestamp, self.minutes * MINUTE)
        return "/".join(
            map(
                "=".join,
                zip(
                    self.types,
                    (start.date().isoformat(), f"{start:%H%M}"),
                    strict=False,
                ),
            )
        )


@dataclass(frozen=True)
class ByHour:
    """Partition by the zero-padded UTC year, month, day and hour of a time column."""

    time: str
    types: ClassVar[dict[str, DataType]] = dict.fromkeys(
        ("year", "month", "day", "hour"), STRING
    )

    def values(self) -> dict[str, Column]:
        date = to_utc_date(self.time)
        date_parts = {
            "month": F.month(date),
            "day": F.dayofmonth(date),
            "hour": F.pmod(periods_since_epoch(self.time, HOUR), F.lit(24)),
        }
        year = F.year(date).cast("string")
        padded_parts = {
            name: F.lpad(part.cast("string"), 2, "0")
            for name, part in date_parts.items()
        }
        return {
            "year": F.lpad(year, F.greatest(F.length(year), F.lit(4)), "0"),
            **padded_parts,
        }

    def cluster(self) -> Column:
        return floor_timestamp(self.time, HOUR)

    def folder_at(self, timestamp: datetime) -> str:
        timestamp = as_utc(timestamp)
        return f"year={timestamp.year:04}/{timestamp:month=%m/day=%d/hour=%H}"


@dataclass(frozen=True)
class ByPeriod:
    """Partition by epoch-aligned periods of whole minutes, each named after its UTC start time."""

    time: str
    width: timedelta
    types: ClassVar[dict[str, DataType]] = {"period": STRING}

    def __post_init__(self) -> None:
        if self.width < MINUTE or self.width % MINUTE:
            raise ValueError(f"a period lasts whole minutes, not {self.width}")

    def values(self) -> dict[str, Column]:
        formatted_start = F.substring(
            format_utc_timestamp(floor_timestamp(self.time, self.width)), 1, 16
        )
        return {"period": F.translate(formatted_start, " :", "T")}

    def cluster(self) -> Column:
        return floor_timestamp(self.time, min(self.width, HOUR))

    def folder_at(self, timestamp: datetime) -> str:
        start = period_start(timestamp, self.width)
        return f"period={start.date().isoformat()}T{start:%H%M}"


@dataclass(frozen=True)
class ByHash:
    """Partition into a fixed number of buckets by hashing ``columns``."""

    columns: Sequence[str]
    buckets: int = 8
    types: ClassVar[dict[str, DataType]] = {"bucket": LONG}

    def values(self) -> dict[str, Column]:
        return {"bucket": self.cluster()}

    def cluster(self) -> Column:
        return F.pmod(F.xxhash64(*self.columns), F.lit(self.buckets))


ByTime = ByDay | ByHour | ByPeriod


@dataclass(frozen=True)
class Layout:
    """A table's schema and partitioning.

    ``key`` is the upsert key, compared with null-safe equality. It identifies a single row, or a group
    of rows if ``key_repeats`` is set. Writes fail on a null in a ``required`` column. With ``per_batch``,
    each partition has one subdirectory per micro-batch, so a retried batch overwrites its own rows
    instead of duplicating them. With ``notes_stamps``, the table tracks a ``_processed_at`` high-water
    mark per partition, so incremental reads list only the partitions with new rows.
    """

    schema: StructType
    partitions: ByTime | ByHash
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    key_repeats: bool = False
    per_batch: bool = False
    notes_stamps: bool = False

    @property
    def grain(self) -> dict[str, int]:
        """The partition granularity settings, which are fixed when a table is created."""
        return {
            f.name: getattr(self.partitions, f.name)
            for f in fields(self.partitions)
            if f.type is int
        }

    def with_grain(self, **grain: int) -> "Layout":
        """Return a copy with the given partition granularity, using defaults for omitted settings."""
        defaults = {name: getattr(type(self.partitions), name) for name in self.grain}
        return replace(self, partitions=replace(self.partitions, **defaults | grain))

    @property
    def sort_columns(self) -> Sequence[str]:
        """The sort columns within each file, which enable data skipping for range filters."""
        return (
            [self.partitions.time]
            if isinstance(self.partitions, ByTime)
            else self.partitions.columns
        )

    def conform(self, rows: DataFrame, schema: StructType) -> DataFrame:
        """Validate, reorder and cast the columns of ``rows`` to match the table's ``schema``.

        Columns added to the table after this layout was declared are optional and default to null.
        """
        input_columns = set(rows.columns)
        if unknown_columns := input_columns - set(schema.fieldNames()):
            raise ValueError(
                f"the table has no columns {sorted(unknown_columns)}; add them first"
            )
        if missing_columns := set(self.schema.fieldNames()) - input_columns:
            raise ValueError(f"the rows lack the columns {sorted(missing_columns)}")
        null_defaults = {
            field.name: F.lit(None)
            for field in schema
            if field.name not in input_columns
        }
        not_null_checks = {
            name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
            for name in self.required
        }
        casts = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
        return rows.withColumns(null_defaults | not_null_checks).selectExpr(*casts)


# Bronze has no unique row key, so an upsert replaces an entire ingestion run.
BRONZE_LAYOUT = Layout(
    BRONZE,
    ByDay("timestamp"),
    key=["_ingested_at"],
    required=["_ingested_at"],
    key_repeats=True,
)
SILVER_LAYOUT = Layout(
    SILVER,
    ByDay("timestamp", minutes=60),
    key=READING_KEY,
    required=[*READING_KEY, "_processed_at", "_dedup_key"],
    notes_stamps=True,
)
GOLD_LAYOUT = Layout(
    GOLD,
    ByDay("window_start", minutes=60),
    key=GOLD_KEY,
    required=["window_start", "window_end", "sensor_id", "_processed_at"],
)
