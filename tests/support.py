"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.entry_points import discover_entry_points
from gaugehouse.session import (
    BROADCAST_KEYS,
    HOT_GROUP_ROWS,
    SLICE_SECONDS,
    TILE_SENSORS,
    scoped_settings,
)
from gaugehouse.sources.snapshot import TABLES

START_TIME = datetime(2025, 10, 30, tzinfo=UTC)
ENTRY_POINTS = discover_entry_points()
# Settings that force small inputs through the code paths intended for large datasets.
LARGE_SCALE_CONF = {
    SLICE_SECONDS.key: 420,
    HOT_GROUP_ROWS.key: 3,
    BROADCAST_KEYS.key: 40,
    TILE_SENSORS.key: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@dataclass(frozen=True)
class RunCase:
    """A test case that runs a job or report against one of the ``snapshots``."""

    name: str
    snapshot: str
    as_if_huge: bool = False

    def __str__(self) -> str:
        return f"{self.name}-{self.snapshot}" + (
            "-as_if_huge" if self.as_if_huge else ""
        )

    def result(self, spark: SparkSession, snapshots: dict[str, str]) -> pa.Table:
        with scoped_settings(spark, LARGE_SCALE_CONF if self.as_if_huge else {}):
            return ENTRY_POINTS[self.name](spark, snapshots[self.snapshot]).toArrow()


def parametrize_snapshots(*names: str) -> pytest.MarkDecorator:
    """Parametrize ``case`` with each named entry point on the ``sample`` and ``awkward`` (edge-case) snapshots."""
    cases = [
        RunCase(name, snapshot) for name in names for snapshot in ("sample", "awkward")
    ]
    return pytest.mark.parametrize("case", cases, ids=str)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def make_event(
    sensor_id: str | None = "a", timestamp: datetime | None = START_TIME, **overrides
) -> dict:
    default_measures = {
        "temperature": 20.0,
        "humidity": 50.0,
        "pressure": 1000.0,
        "ph": 7.0,
    }
    default_attributes = {"location": "hall", "status": "active"}
    return {
        "sensor_id": sensor_id,
        "timestamp": timestamp,
        **default_measures,
        **default_attributes,
        **overrides,
    }


def make_bronze_row(offset: int | None, *event_key, **overrides) -> dict:
    kafka_metadata = {
        "_kafka_topic": "readings",
        "_kafka_partition": 0,
        "_kafka_offset": offset,
    }
    return {
        "_ingested_at": at(minutes=5),
        **kafka_metadata,
        **make_event(*event_key, **overrides),
    }


def make_silver_row(
    sensor_id: str = "a", timestamp: datetime = START_TIME, **overrides
) -> dict:
    metadata = {"_processed_at": timestamp, "_dedup_key": f"{sensor_id}|{timestamp}"}
    return metadata | make_event(sensor_id, timestamp, **overrides)


def payload(fields: dict) -> str:
    return json.dumps(fields, default=datetime.isoformat)


def make_message(offset: int, value: dict | str | bytes | None, **overrides) -> dict:
    value = payload(value) if isinstance(value, dict) else value
    kafka_metadata = {"msg_topic": "readings", "msg_partition": 0, "msg_offset": offset}
    encoded = value.encode() if isinstance(value, str) else value
    return {
        **kafka_metadata,
        "msg_time": at(minutes=1),
        "msg_value": encoded,
        **overrides,
    }


def make_dead_letter(offset: int, value: dict | str, **overrides) -> dict:
    text = payload(value) if isinstance(value, dict) else value
    kafka_metadata = {"msg_partition": 0, "msg_offset": offset}
    return {**kafka_metadata, "msg_time": at(minutes=5), "msg_value": text, **overrides}


def create_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_snapshot(directory: Path, **tables: Iterable[dict]) -> str:
    """Write a snapshot with the given rows and return its path. Unspecified tables are written empty."""
    for table in TABLES:
        arrow_table = create_arrow_table(table.schema, tables.get(table.name, []))
        pq.write_table(arrow_table, directory / f"{table.name}.parquet")
    return str(directory)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the snapshot's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_records(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def format_schema(table: pa.Table) -> str:
    """Return the column names and types as a Spark schema string."""
    return from_arrow_schema(table.schema).simpleString()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    rows.sort(key=lambda row: [_sort_key(value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, treating NaNs as equal and comparing doubles with a tolerance."""
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _tables_equal(actual, expected)
    ):
        return
    actual, expected = (
        sorted(collect_records(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name.split(".")[0]),
    )
    batch_id = last_commit.name.split(".")[0]
    for path in (checkpoint / "commits").iterdir():
        if path.name.lstrip(".").split(".")[0] == batch_id:
            path.unlink()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _tables_equal(actual: pa.Table, expected: pa.Table) -> bool:
    """Compare tables column by column. Much faster than comparing rows, but cannot report what differs."""
    if actual.shape != expected.shape or format_schema(actual) != format_schema(
        expected
    ):
        return False
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in expected.column_names if name not in float_columns
    ]
    order_by = ", ".join(f'"{name}"' for name in exact_columns + float_columns)
    with duckdb.connect() as connection:
        actual, expected = (
            connection.from_arrow(table).order(order_by).to_arrow_table()
            for table in (actual, expected)
        )
    return actual.select(exact_columns).equals(expected.select(exact_columns)) and all(
        actual[name].is_null().equals(expected[name].is_null())
        and np.allclose(
            actual[name], expected[name], rtol=5e-10, atol=5e-10, equal_nan=True
        )
        for name in float_columns
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, value)
    return (2, value)


def _row_sort_key(row: dict) -> list:
    """Build a sort key with non-float columns first, so floating-point rounding cannot reorder rows."""
    names = sorted(row)
    exact_keys = [
        (1,) if isinstance(row[name], float) else _sort_key(row[name]) for name in names
    ]
    return exact_keys + [_sort_key(row[name]) for name in names]
