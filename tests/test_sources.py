"""Tests for tables, topics, leases and scratch storage."""

import os
import time
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gaugehouse.functions.instants import DAY, HOUR, SECOND
from gaugehouse.layers.dead_letters import open_dead_letter_queue
from gaugehouse.schemas import DOUBLE, TIMESTAMP, LONG, MESSAGE, STRING, schema_of
from gaugehouse.session import BROADCAST_KEYS, scoped_settings
from gaugehouse.sources import parquet_table, scratch
from gaugehouse.sources.catalog_table import CatalogTable
from gaugehouse.sources.files import Folder
from gaugehouse.sources.layouts import GOLD_LAYOUT, SILVER_LAYOUT, ByDay, ByHour, Layout
from gaugehouse.sources.lease import LeaseHeldError, exclusive
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.pruning import coalesce_ranges
from gaugehouse.sources.tables import open_table
from gaugehouse.sources.topics import KafkaTopic, as_letters, from_kafka_records
from gaugehouse.streaming.runner import Batch
from tests.support import (
    at,
    list_data_files,
    create_df,
    make_message,
    get_physical_plan,
    collect_records,
    make_silver_row,
    values,
)

ROW_SCHEMA = schema_of(time=TIMESTAMP, name=STRING, value=LONG)
DAILY_LAYOUT = Layout(
    ROW_SCHEMA, ByDay("time"), key=["time", "name"], required=["time"]
)


def rows(spark, *triples):
    """Create a DataFrame from (hour, name, value) tuples."""
    records = (
        {"time": at(hours=hour), "name": name, "value": value}
        for hour, name, value in triples
    )
    return create_df(spark, ROW_SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), DAILY_LAYOUT)
    table.append(rows(spark, (0, None, 1), (0, "", 2), (5, "a", 3), (24, "a", 4)))
    return table


def test_writes_snappy_files_partitioned_by_utc_day(table, tmp_path):
    assert table.partitions() == ["event_day=2025-10-30", "event_day=2025-10-31"]
    footers = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in list_data_files(tmp_path)
    ]
    assert {(footer.compression, footer.is_stats_set) for footer in footers} == {
        ("SNAPPY", True)
    }


def test_upsert_distinguishes_null_from_empty_key_and_skips_other_partitions(
    spark, table, tmp_path
):
    other_day_files = list_data_files(tmp_path / "event_day=2025-10-31")
    table.upsert(rows(spark, (0, None, 10), (48, "b", 50)))
    assert values(table.read(), "value") == [2, 3, 4, 10, 50]
    assert list_data_files(tmp_path / "event_day=2025-10-31") == other_day_files
    assert not list(tmp_path.glob("_staging*"))


def test_interrupted_upsert_is_fully_visible_to_readers_and_next_writer(
    spark, table, tmp_path, monkeypatch
):
    def delete_partition_files_and_fail(*_):
        for file in list_data_files(tmp_path / "event_day=2025-10-30"):
            file.unlink()
        raise OSError("stopped between removing the old files and adding the new")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ParquetTable, "_write", delete_partition_files_and_fail)
        table.upsert(rows(spark, (0, None, 10)))
    assert values(table.read(), "value") == [2, 3, 4, 10]
    assert values(table.read(until=at(hours=1)), "value") == [2, 10]
    table.append(rows(spark, (1, "later", 20)))
    assert values(table.prepare().read(), "value") == [2, 3, 4, 10, 20]


def test_empty_upsert_leaves_files_unchanged(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    table.upsert(rows(spark))
    assert list_data_files(tmp_path) == files_before


def test_rejected_upsert_leaves_no_orphan_files(spark, table, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(PySparkException, match="time must not be null"):
        table.upsert(create_df(spark, ROW_SCHEMA, [{"name": "timeless"}]).coalesce(1))
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("write", [ParquetTable.append, ParquetTable.load])
def test_each_file_is_sorted_by_time(spark, tmp_path, write):
    unsorted_df = rows(spark, *((i * 37 % 100, "a", i) for i in range(100))).coalesce(1)
    write(ParquetTable(spark, str(tmp_path), DAILY_LAYOUT), unsorted_df)
    times_per_file = [
        pq.ParquetFile(file).read()["time"].to_pylist()
        for file in list_data_files(tmp_path)
    ]
    assert [times == sorted(times) for times in times_per_file] == [True] * 5


def test_delete_between_handles_partial_and_whole_partitions(table):
    table.delete_between(at(hours=5), None)
    assert values(table.read(), "value") == [1, 2]


def test_replace_all_drops_partitions_missing_from_new_data(spark, table):
    table.replace_all(rows(spark, (24, "b", 9)))
    assert values(table.read(), "value") == [9]


def test_add_column_does_not_rewrite_files(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    table.add_column("co2_ppm", DOUBLE)
    table.append(rows(spark, (1, "b", 5)).withColumn("co2_ppm", F.lit(400.0)))
    assert files_before < list_data_files(tmp_path)
    assert values(table.read(), "co2_ppm") == [None, None, None, None, 400.0]


def test_append_rejects_unknown_columns_and_null_required_values(spark, table):
    with pytest.raises(ValueError, match="no columns"):
        table.append(rows(spark).withColumn("typo", F.lit(1)))
    with pytest.raises(PySparkException, match="time must not be null"):
        table.append(create_df(spark, ROW_SCHEMA, [{"name": "timeless"}]))
    assert table.read().count() == 4


def test_replace_all_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        ParquetTable(spark, str(tmp_path), DAILY_LAYOUT).replace_all(
            rows(spark, (0, "a", 1))
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_range_read_prunes_hourly_partitions_and_files_respect_row_limit(
    spark, tmp_path
):
    table = ParquetTable(
        spark, str(tmp_path), Layout(ROW_SCHEMA, ByHour("time")), max_rows_per_file=2
    )
    table.append(
        rows(spark, (0, "a", 1), (1, "a", 2), (1, "b", 3), (1.5, "c", 4), (2, "a", 5))
    )
    second_hour_df = table.read(at(hours=1), at(hours=2))
    assert values(second_hour_df, "value") == [2, 3, 4]
    assert [
        "/year=2025/month=10/day=30/hour=01/" in file
        for file in second_hour_df.inputFiles()
    ] == [True] * 2


def test_lookup_reads_only_batch_time_ranges(spark, table):
    lookup_df = table.read_around(
        rows(spark, (0.1, "b", 0), (5, "b", 0), (1000, "b", 0))
    )
    assert values(lookup_df, "value") == [3]
    assert len(lookup_df.inputFiles()) == 1
    assert "GreaterThanOrEqual(time," in get_physical_plan(lookup_df)


@pytest.mark.parametrize(("room", "found"), [(5, [2]), (2, [1, 2]), (1, [1, 2, 3])])
def test_lookup_filters_sparsest_hours_by_key_within_broadcast_limit(
    spark, table, room, found
):
    batch_df = rows(
        spark, (0, "", 0), (0, "", 0), (0, "b", 0), (5, "b", 0), (5, "c", 0)
    )
    with scoped_settings(
        spark, {BROADCAST_KEYS.key: room, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        lookup_df = table.read_around(batch_df, same=DAILY_LAYOUT.key)
        assert "hashpartitioning" not in get_physical_plan(lookup_df)
        assert values(lookup_df, "value") == found


@given(st.sets(st.integers(-50, 50)), st.integers(1, 5))
def test_coalesced_ranges_cover_all_points_and_are_exact_within_limit(
    points, max_ranges
):
    ranges = coalesce_ranges(((point, point) for point in points), max_ranges)
    covered = {point for first, last in ranges for point in range(first, last + 1)}
    assert len(ranges) <= max_ranges
    assert covered >= points if len(points) > max_ranges else covered == points


def test_incremental_read_prunes_old_partitions_regardless_of_file_mtime(
    spark, tmp_path
):
    silver = ParquetTable(spark, str(tmp_path), SILVER_LAYOUT)
    now = datetime.now(UTC)
    for name, hour, processed_at in [("old", 0, now - DAY), ("new", 1, now)]:
        silver.append(
            create_df(
                spark,
                SILVER_LAYOUT.schema,
                [make_silver_row(name, at(hours=hour), _processed_at=processed_at)],
            )
        )
    for file in list_data_files(tmp_path):
        os.utime(file, (0, (now - DAY).timestamp()))
    recent_df = silver.read_processed_since(now)
    assert (values(recent_df, "sensor_id"), len(recent_df.inputFiles())) == (["new"], 1)


def test_incremental_read_includes_partitions_no_longer_tracked(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_table, "_MOST_NOTED", 1)
    silver = ParquetTable(spark, str(tmp_path), SILVER_LAYOUT)
    for hour in range(3):
        silver.append(
            create_df(
                spark,
                SILVER_LAYOUT.schema,
                [make_silver_row(f"s{hour}", at(hours=hour))],
            )
        )
    assert values(silver.read_processed_since(at(hours=1)), "sensor_id") == ["s1", "s2"]
    assert len(silver.read_processed_since(at(hours=2)).inputFiles()) == 1


def test_reopened_table_keeps_partition_granularity_and_prunes_lookups(spark, tmp_path):
    ParquetTable(spark, str(tmp_path), DAILY_LAYOUT.with_grain(minutes=2)).prepare()
    table = ParquetTable(spark, str(tmp_path), DAILY_LAYOUT)
    table.append(rows(spark, *((minute / 60, "a", minute) for minute in range(-5, 70))))
    assert len(table.read_around(rows(spark, (1, "a", 0))).inputFiles()) == 1
    range_df = table.read(at(minutes=-1), at(minutes=3))
    assert (values(range_df, "value"), len(range_df.inputFiles())) == ([-1, 0, 1, 2], 3)


def test_builtin_catalog_table_is_writable_by_name_and_data_survives_drop(spark):
    table = open_table(spark, "table:default.changing", DAILY_LAYOUT)
    table.append(rows(spark, (0, None, 1), (0, "a", 2), (24, "a", 3), (48, "a", 4)))
    table.add_column("co2_ppm", DOUBLE)
    table.upsert(rows(spark, (0, None, 10)).withColumn("co2_ppm", F.lit(400.0)))
    table.delete_between(at(hours=48), None)
    assert values(spark.table("changing"), "value", "co2_ppm") == [
        (2, None),
        (3, None),
        (10, 400.0),
    ]
    spark.sql("DROP TABLE changing")
    second_day_df = open_table(spark, "table:changing", DAILY_LAYOUT).read(
        since=at(hours=24)
    )
    assert values(second_day_df, "value") == [3]
    assert "PartitionFilters" in get_physical_plan(second_day_df)


def test_catalog_upsert_passes_rows_to_merge_statement(spark, monkeypatch):
    table = CatalogTable(spark, "lake.readings", DAILY_LAYOUT)
    calls = []
    monkeypatch.setattr(CatalogTable, "exists", lambda _: True)
    monkeypatch.setattr(CatalogTable, "schema", ROW_SCHEMA)
    monkeypatch.setattr(
        spark, "sql", lambda sql, changes: calls.append((sql, values(changes, "value")))
    )
    table.upsert(rows(spark, (0, "a", 1)))
    assert calls == [(table.merge_statement(), [1])]


def test_kafka_dead_letters_deduplicate_retries_but_keep_source_duplicates(
    spark, monkeypatch
):
    published = []

    def capture_save(writer, **options):
        assert options == {
            "format": "kafka",
            "mode": "append",
            "kafka.bootstrap.servers": "one:9092",
            "topic": "dead",
        }
        published.extend(collect_records(writer._df))

    monkeypatch.setattr(DataFrameWriter, "save", capture_save)
    dlq_df = create_df(
        spark,
        "key string, value string",
        [{"key": "", "value": text} for text in "aab"],
    )
    for _ in range(2):
        open_dead_letter_queue(spark, "kafka://one:9092/dead").publish(
            dlq_df, Batch("stream", 0)
        )
    keyed = [
        make_message(offset, row["value"], msg_key=row["key"].encode())
        for offset, row in enumerate(published)
    ]
    keyless = [make_message(offset, "c") for offset in (8, 9)]
    assert values(
        as_letters(create_df(spark, MESSAGE, keyed + keyless)), "msg_value"
    ) == list("aabcc")


def test_catalog_statements_are_valid_spark_sql(spark):
    gold = open_table(spark, "table:lake.gold.metrics", GOLD_LAYOUT)
    parser = spark._jsparkSession.sessionState().sqlParser()
    statements = {
        "CreateTable": gold.create_statement(),
        "MergeIntoTable": gold.merge_statement().format(changes="changes"),
        "DeleteFromTable": gold.delete_statement(at(), None),
    }
    assert [parser.parsePlan(sql).nodeName() for sql in statements.values()] == list(
        statements
    )
    assert "PARTITIONED BY (days(`window_start`))" in statements["CreateTable"]
    assert (
        "stored.`location` IS NOT DISTINCT FROM fresh.`location`"
        in statements["MergeIntoTable"]
    )


def test_catalog_table_supports_add_column_append_and_lookup(spark):
    spark.sql(f"CREATE TABLE readings ({ROW_SCHEMA.toDDL()}) USING parquet")
    table = CatalogTable(spark, "default.readings", DAILY_LAYOUT)
    table.add_column("co2_ppm", DOUBLE)
    table.append(rows(spark, (0, "a", 1), (5, "a", 2)))
    assert values(table.read_around(rows(spark, (5, "b", 0))), "value", "co2_ppm") == [
        (2, None)
    ]


def test_kafka_topic_reads_from_earliest_offset_and_tolerates_data_loss(spark):
    options = KafkaTopic.at("kafka://one:9092,two:9092/readings").read_options(16, 1000)
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "16",
        "maxOffsetsPerTrigger": "1000",
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    assert from_kafka_records(create_df(spark, kafka_schema, [])).schema == MESSAGE
    with pytest.raises(ValueError, match="host:port/topic"):
        KafkaTopic.at("kafka://one:9092")


def test_lease_is_renewed_while_held_and_released_on_failure(spark, tmp_path):
    lease_dir = Folder(spark, str(tmp_path))
    with pytest.raises(KeyError), exclusive(lease_dir, lifetime=2 * SECOND):
        time.sleep(2.5)
        with pytest.raises(LeaseHeldError), exclusive(lease_dir):
            pass
        raise KeyError
    with exclusive(lease_dir):
        pass


@pytest.mark.parametrize(("left", "is_free"), [(-SECOND, True), (HOUR, False)])
def test_lease_of_killed_run_expires(spark, tmp_path, left: timedelta, is_free):
    (tmp_path / "run-killed").mkdir()
    (tmp_path / "run-killed" / "expires_at").write_text(
        str(time.time() + left.total_seconds())
    )
    with nullcontext() if is_free else pytest.raises(LeaseHeldError):
        with exclusive(Folder(spark, str(tmp_path))):
            pass


def test_scratch_tables_are_written_under_session_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialize_deletes_only_superseded_scratch_tables(spark, table, tmp_path):
    source_df = table.read()
    source_files = list_data_files(tmp_path)
    first_df = scratch.materialize(source_df, superseding=source_df)
    second_df = scratch.materialize(first_df, superseding=first_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in first_df.inputFiles()
    )
    assert (list_data_files(tmp_path), second_df.count()) == (source_files, 4)


def test_compaction_preserves_rows_and_skips_other_partitions(spark, table, tmp_path):
    for value in (5, 6):
        table.append(rows(spark, (value, "b", value), (24 + value, "b", 0)))
    second_day_files = list_data_files(tmp_path / "event_day=2025-10-31")
    table.merge_small_files(None, at(hours=36), most_files=2)
    assert len(list_data_files(tmp_path / "event_day=2025-10-30")) == 1
    assert list_data_files(tmp_path / "event_day=2025-10-31") == second_day_files
    assert values(table.read(), "value") == [0, 0, 1, 2, 3, 4, 5, 6]
