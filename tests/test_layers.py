"""Tests that the medallion layer jobs handle interruptions, retries and late-arriving readings."""

import json
import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugehouse.functions.instants import DAY, MINUTE
from gaugehouse.functions.rules import BASIC_RULES, STRICT_RULES
from gaugehouse.layers.bronze import start_ingestion
from gaugehouse.layers.gold import (
    Bookmark,
    add_metrics,
    rebuild_gold,
    rebuild_gold_since,
    refresh_gold,
    aggregate_readings,
)
from gaugehouse.layers.silver import CleaningJob
from gaugehouse.maintenance.compaction import compact, compute_daily_totals
from gaugehouse.maintenance.export import export_by_hour
from gaugehouse.maintenance.retention import (
    ARCHIVE_LAYOUT,
    archive_expired_readings,
    read_hourly_history,
)
from gaugehouse.plans import recovery_drill
from gaugehouse.plans.backfill import reprocess_dead_letters
from gaugehouse.plans.medallion import Lake
from gaugehouse.plans.replay import replay
from gaugehouse.plans.takeover import catalog_takeover_run
from gaugehouse.reports.dashboards import DASHBOARDS
from gaugehouse.schemas import BRONZE, DEAD_LETTER, DOUBLE, MESSAGE, SILVER
from gaugehouse.session import scoped_settings
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import FORMATS, Feed
from gaugehouse.sources.lease import LeaseHeldError, exclusive
from gaugehouse.sources.metastore_table import create_namespace
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.tables import CATALOG_PREFIX
from gaugehouse.streaming.runner import Batch, StreamRun
from tests.support import (
    assert_same_rows,
    at,
    make_bronze_row,
    list_data_files,
    make_event,
    remove_last_commit,
    create_df,
    make_dead_letter,
    make_message,
    make_silver_row,
    values,
    write_snapshot,
)

RELAXED_RULES = BASIC_RULES.with_limits("pressure", low=700.0)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path))


@pytest.fixture
def topic(spark, tmp_path):
    return Feed(spark, str(tmp_path / "topic"), MESSAGE)


def append_to_feed(feed: Feed, *rows: dict) -> None:
    feed.append(create_df(feed.spark, feed.schema, rows))


def append_silver_rows(table: ParquetTable, *rows: dict) -> None:
    table.append(create_df(table.spark, SILVER, rows))


@pytest.mark.parametrize("file_format", FORMATS)
def test_ingestion_resumes_without_duplicating_retried_batch(
    spark, tmp_path, topic, file_format
):
    bronze = Feed(spark, str(tmp_path / "bronze"), BRONZE, file_format)
    run = StreamRun(str(tmp_path / "checkpoint"))
    time = at(microseconds=1)
    append_to_feed(topic, make_message(0, make_event("a", time)), make_message(1, None))
    start_ingestion(topic.stream(), bronze, run).awaitTermination()
    remove_last_commit(tmp_path / "checkpoint")
    append_to_feed(topic, make_message(5, make_event("a", time)))
    start_ingestion(topic.stream(), bronze, run).awaitTermination()
    assert values(bronze.read(), "_kafka_offset", "timestamp") == [
        (0, time),
        (1, None),
        (5, time),
    ]


def test_cleaning_keeps_first_valid_duplicate_and_is_idempotent(spark, lake, tmp_path):
    append_silver_rows(lake.silver, make_silver_row("stored", temperature=1.0))
    batch_df = create_df(
        spark,
        BRONZE,
        [
            make_bronze_row(0, "a", ph=15.0),
            make_bronze_row(None, "a", temperature=4.0),
            make_bronze_row(2, "a", temperature=3.0),
            make_bronze_row(1, "a", temperature=2.0),
            make_bronze_row(3, "stored", temperature=9.0),
        ],
    )
    for _ in range(2):
        lake.cleaning().process(batch_df, Batch("stream", 0))
    assert values(lake.silver.read(), "sensor_id", "temperature") == [
        ("a", 2.0),
        ("stored", 1.0),
    ]
    (payload,) = values(lake.letters.read(), "msg_value")
    assert (
        json.loads(payload).items()
        >= {"ph": 15.0, "_kafka_offset": 0, "reasons": ["ph"]}.items()
    )


def test_cleaning_deduplicates_against_stored_readings_with_extreme_timestamps(
    spark, lake
):
    times = [at().replace(year=year, day=10) for year in (1, 1582, 1969, 9999)]
    append_silver_rows(lake.silver, *(make_silver_row("a", time) for time in times))
    lake.cleaning().process(
        create_df(spark, BRONZE, (make_bronze_row(0, "a", t) for t in times)),
        Batch("stream", 0),
    )
    assert values(lake.silver.read(), "timestamp") == times


def test_cleaning_writes_nothing_for_empty_batch(spark, lake, tmp_path):
    lake.cleaning().process(create_df(spark, BRONZE, []), Batch("stream", 0))
    assert not list_data_files(tmp_path)


@pytest.mark.parametrize("window", [MINUTE, timedelta(hours=7)])
def test_incremental_refresh_with_late_readings_matches_full_aggregation(
    lake, tmp_path, window
):
    bookmark = Bookmark(lake.progress)
    unaffected_partition = tmp_path / "sensor_metrics_1min.parquet/event_day=2025-11-09"
    initial_times = [at(seconds=10), at(minutes=-61), at(days=10, hours=12)]
    append_silver_rows(
        lake.silver,
        *(
            make_silver_row("a", time, location=None, _processed_at=at(days=11))
            for time in initial_times
        ),
    )
    refresh_gold(lake.silver, lake.gold, bookmark, window=window)
    files_before = list_data_files(unaffected_partition)
    late_row = make_silver_row(
        "a", at(seconds=20), location=None, temperature=30.0, _processed_at=at(days=12)
    )
    append_silver_rows(
        lake.silver, late_row, late_row | {"timestamp": at(seconds=30), "location": ""}
    )
    refresh_gold(lake.silver, lake.gold, bookmark, window=window)
    assert_same_rows(
        lake.gold.read().drop("_processed_at"),
        aggregate_readings(lake.silver.read(), window),
    )
    assert files_before and list_data_files(unaffected_partition) == files_before


def test_refresh_picks_up_remainder_of_partially_visible_append(lake, tmp_path):
    append_silver_rows(lake.silver, make_silver_row("a"))
    lake.aggregate()
    append_silver_rows(lake.silver, make_silver_row("b"))
    lake.aggregate()
    assert values(lake.gold.read(), "sensor_id") == ["a", "b"]
    files_before = list_data_files(tmp_path)
    lake.aggregate()
    assert list_data_files(tmp_path) == files_before


def test_failed_stage_aborts_run_and_next_run_resumes(lake, topic, monkeypatch):
    def raise_disk_full(*_, **__):
        raise OSError("the disk is full")

    append_to_feed(
        topic,
        make_message(0, make_event("a")),
        make_message(1, make_event("a", ph=99.0)),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk is full"
    ):
        patch.setattr(ParquetTable, "append", raise_disk_full)
        lake.run_once(topic.stream())
    assert not lake.gold.exists()
    append_to_feed(
        topic,
        make_message(2, make_event("a")),
        make_message(3, make_event("a", at(seconds=1), temperature=21.0)),
    )
    lake.run_once(topic.stream())
    assert values(lake.gold.read(), "event_count", "avg_temperature") == [(2, 20.5)]
    assert lake.letters.read().count() == 1


def test_lease_prevents_concurrent_runs(lake, topic):
    with exclusive(lake.progress), pytest.raises(LeaseHeldError):
        lake.run_once(topic.stream())


def test_new_measure_propagates_to_silver_and_can_be_validated(spark, tmp_path, topic):
    lake = Lake.under(spark, str(tmp_path), measures=["co2_ppm"])
    append_silver_rows(lake.silver, make_silver_row("old"))
    append_to_feed(
        topic,
        make_message(0, make_event("new", co2_ppm=420.0)),
        make_message(1, make_event("bad", co2_ppm=-1.0)),
    )
    lake.ingest(topic.stream())
    lake.clean(BASIC_RULES.with_limits("co2_ppm", low=0.0))
    assert values(lake.silver.read(), "sensor_id", "co2_ppm") == [
        ("new", 420.0),
        ("old", None),
    ]


def test_backfill_preserves_measures_added_to_silver_schema(spark, lake, tmp_path):
    lake.silver.prepare().add_column("co2_ppm", DOUBLE)
    dead_letters_df = create_df(
        spark,
        DEAD_LETTER,
        [make_dead_letter(0, make_event(pressure=750.0, co2_ppm=420.0))],
    )
    reprocess_dead_letters(
        dead_letters_df,
        lake.silver,
        str(tmp_path / "failing"),
        RELAXED_RULES.with_limits("co2_ppm", low=0.0),
    )
    assert values(lake.silver.read(), "co2_ppm") == [420.0]


def test_replay_is_idempotent_and_preserves_earlier_rows(lake):
    append_silver_rows(
        lake.silver,
        make_silver_row("early", temperature=1.0),
        make_silver_row("gone", at(hours=2)),
    )
    append_to_feed(
        lake.bronze,
        make_bronze_row(0, "early"),
        make_bronze_row(1, "thin air", at(hours=3), pressure=750.0),
    )
    for _ in range(2):
        replay(
            lake.bronze.stream(),
            CleaningJob(lake.silver, lake.letters, RELAXED_RULES),
            at(hours=1),
        )
    assert values(lake.silver.read(), "sensor_id", "temperature") == [
        ("early", 1.0),
        ("thin air", 20.0),
    ]


def test_gold_rebuild_drops_readings_removed_by_stricter_replay(lake):
    early_row = make_bronze_row(0, "a", status="?")
    same_window_row = make_bronze_row(1, "a", at(minutes=1))
    rejected_rows = [
        make_bronze_row(2, "a", at(seconds=100), status="?"),
        make_bronze_row(3, "a", at(days=1), status="?"),
    ]
    append_to_feed(lake.bronze, early_row, same_window_row, *rejected_rows)
    lake.clean()
    lake.aggregate()
    replay(lake.bronze.stream(), lake.cleaning(STRICT_RULES), at(seconds=90))
    rebuild_gold_since(lake.silver, lake.gold, at(seconds=90))
    assert values(lake.gold.read(), "window_start", "event_count") == [
        (at(), 1),
        (at(minutes=1), 1),
    ]


def test_backfill_is_idempotent_and_retains_records_that_still_fail(
    spark, lake, tmp_path
):
    # The last payload is intentionally truncated JSON.
    payloads = [
        make_event(pressure=750.0),
        make_event(pressure=760.0),
        make_event(pressure=650.0),
        '{"sensor_id": "a',
    ]
    dead_letters_df = create_df(
        spark,
        DEAD_LETTER,
        (make_dead_letter(offset, payload) for offset, payload in enumerate(payloads)),
    )
    for _ in range(2):
        reprocess_dead_letters(
            dead_letters_df, lake.silver, str(tmp_path / "failing"), RELAXED_RULES
        )
    assert values(lake.silver.read(), "pressure", "_dedup_key") == [
        (750.0, "a|2025-10-30 00:00:00")
    ]
    assert values(spark.read.parquet(str(tmp_path / "failing")), "msg_offset") == [2, 3]


def test_retention_counts_readings_once_after_interruption_and_late_arrival(
    spark, lake, tmp_path, monkeypatch
):
    archive = ParquetTable(spark, str(tmp_path / "archive"), ARCHIVE_LAYOUT)
    append_silver_rows(
        lake.silver,
        make_silver_row("a", temperature=10.0),
        make_silver_row("a", at(hours=1)),
    )
    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "delete_between", lambda *_: None)
        archive_expired_readings(lake.silver, archive, at(hours=1))
    append_silver_rows(
        lake.silver, make_silver_row("a", at(minutes=1), _processed_at=at() + DAY)
    )
    archive_expired_readings(lake.silver, archive, at(hours=1))
    hourly_df = read_hourly_history(lake.silver.read(), archive.read())
    actual = values(hourly_df, "tier", "event_count", "avg_temperature")
    assert actual == [("archive", 2, 15.0), ("live", 1, 20.0)]


def test_json_compaction_is_idempotent_and_lossless(spark, snapshots, tmp_path):
    bronze_df = snapshot.BRONZE.read(spark, snapshots["awkward"])
    feed = Feed(spark, str(tmp_path / "json"), BRONZE, "json")
    feed.append(bronze_df.repartition(20))
    compact(feed, str(tmp_path / "table"))
    table = compact(feed, str(tmp_path / "table"))
    assert_same_rows(table.read(), bronze_df)
    assert len(list_data_files(tmp_path / "table")) == len(table.partitions())


def test_incremental_compaction_preserves_earlier_runs(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "feed"), BRONZE)
    path = str(tmp_path / "table")
    append_to_feed(feed, make_bronze_row(0), make_bronze_row(1, "a", at(days=-1)))
    compact(feed, path)
    previous_day_files = list_data_files(tmp_path / "table/event_day=2025-10-29")
    append_to_feed(feed, *[make_bronze_row(2, _ingested_at=at(hours=1))] * 2)
    assert values(compact(feed, path, since=at(hours=1)).read(), "_kafka_offset") == [
        0,
        1,
        2,
        2,
    ]
    assert (
        previous_day_files
        and list_data_files(tmp_path / "table/event_day=2025-10-29")
        == previous_day_files
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    export_by_hour(
        create_df(spark, BRONZE, [make_bronze_row(0), make_bronze_row(1, "a", None)]),
        str(tmp_path),
    )
    new_rows = [
        make_bronze_row(2),
        make_bronze_row(2),
        make_bronze_row(3, "a", at(hours=1)),
    ]
    assert_same_rows(
        export_by_hour(create_df(spark, BRONZE, new_rows), str(tmp_path)).read(),
        new_rows,
    )


def test_daily_totals_reflect_duplicates_nan_and_microseconds(spark):
    microsecond_row = make_bronze_row(1, "a", at(microseconds=1), temperature=math.nan)
    rows = [
        make_bronze_row(0),
        make_bronze_row(0),
        microsecond_row,
        make_bronze_row(2, "a", None),
    ]
    totals_df = compute_daily_totals(create_df(spark, BRONZE, rows))
    assert values(totals_df, *totals_df.columns) == [
        (None, 1, 1, 0, None),
        (at().date(), 3, 2, 1, at(microseconds=1)),
    ]


def test_deduplication_is_independent_of_ingestion_batch_size(lake, topic):
    append_to_feed(topic, make_message(7, make_event(temperature=30.0)))
    append_to_feed(topic, make_message(3, make_event(temperature=10.0)))
    lake.run_once(topic.stream(max_files_per_batch=1))
    assert values(lake.gold.read(), "avg_temperature") == [10.0]


def test_late_reading_rewrites_only_its_hourly_gold_partition(lake, tmp_path):
    day_partition = tmp_path / "sensor_metrics_1min.parquet/event_day=2025-10-30"
    append_silver_rows(
        lake.silver, *(make_silver_row("a", at(hours=hour)) for hour in range(3))
    )
    lake.aggregate()
    files_before = list_data_files(day_partition)
    append_silver_rows(
        lake.silver,
        make_silver_row("a", at(hours=1, seconds=1), _processed_at=at(days=1)),
    )
    lake.aggregate()
    assert {
        file.parent.name for file in files_before ^ list_data_files(day_partition)
    } == {"time_of_day=0100"}
    assert values(lake.gold.read(), "event_count") == [1, 1, 2]


def test_live_metrics_include_readings_not_yet_in_gold_and_deduplicate_redeliveries(
    spark, lake
):
    def clean_batch(batch_id: int, *rows: dict) -> None:
        job = CleaningJob(lake.silver, lake.letters, processed_at=at(days=batch_id))
        job.process(create_df(spark, BRONZE, rows), Batch("stream", batch_id))

    clean_batch(0, make_bronze_row(0, "a"), make_bronze_row(1, "b"))
    lake.aggregate()
    clean_batch(
        1,
        make_bronze_row(2, "a", temperature=99.0),
        make_bronze_row(3, "a", at(seconds=1), temperature=20.25),
    )
    assert values(lake.live_metrics(), "event_count", "avg_temperature") == [
        (1, 20.0),
        (2, 20.13),
    ]
    assert values(lake.gold.read(), "event_count") == [1, 1]


def test_readings_are_counted_once_after_retention_late_arrival_and_replay(
    spark, tmp_path
):
    lake = Lake.under(spark, str(tmp_path), measures=["co2_ppm"])
    archive = ParquetTable(spark, str(tmp_path / "archive"), ARCHIVE_LAYOUT)
    cutoff = at(hours=1)
    add_metrics(lake.gold, "co2_ppm", ["count", "max"])
    valid_rows = [
        make_bronze_row(
            n, "a", at(seconds=n), location=None, temperature=10.0, co2_ppm=400.0
        )
        for n in range(5)
    ]
    append_to_feed(lake.bronze, *valid_rows, make_bronze_row(5, ph=15.0))
    lake.clean()
    lake.aggregate()
    archive_expired_readings(lake.silver, archive, cutoff)
    append_to_feed(
        lake.bronze,
        valid_rows[0],
        make_bronze_row(6, "a", at(seconds=6), location=None, temperature=40.0),
    )
    lake.clean()
    lake.aggregate()
    metric_columns = ["event_count", "avg_temperature", "co2_ppm_count", "max_co2_ppm"]
    assert values(lake.gold.read(), *metric_columns) == [(6, 15.0, 5, 400.0)]

    replay(lake.bronze.stream(), lake.cleaning(), at())
    rebuild_gold_since(lake.silver, lake.gold, at())
    archive_expired_readings(lake.silver, archive, cutoff)
    assert values(lake.gold.read(), *metric_columns) == [(6, 15.0, 5, 400.0)]
    assert values(
        read_hourly_history(lake.silver.read(), archive.read()), "tier", "event_count"
    ) == [("archive", 6)]
    assert len(set(values(lake.letters.read(), "msg_partition", "msg_offset"))) == 2


def test_gold_does_not_double_count_archived_readings_pending_deletion(
    spark, lake, tmp_path, monkeypatch
):
    append_silver_rows(
        lake.silver, make_silver_row("a"), make_silver_row("a", at(minutes=1))
    )
    monkeypatch.setattr(ParquetTable, "delete_between", lambda *_: None)
    archive_expired_readings(
        lake.silver,
        ParquetTable(spark, str(tmp_path / "archive"), ARCHIVE_LAYOUT),
        at(hours=1),
    )
    rebuild_gold(lake.silver, lake.gold, window=5 * MINUTE)
    assert values(lake.gold.read(), "event_count") == [2]


def test_gold_includes_late_reading_archived_before_refresh(spark, lake, tmp_path):
    append_silver_rows(lake.silver, make_silver_row("a"))
    lake.aggregate()
    append_silver_rows(lake.silver, make_silver_row("a", at(seconds=1)))
    archive_expired_readings(
        lake.silver,
        ParquetTable(spark, str(tmp_path / "archive"), ARCHIVE_LAYOUT),
        at(hours=1),
    )
    lake.aggregate()
    assert values(lake.gold.read(), "event_count") == [2]


def test_recovery_drill_fails_if_nothing_was_interrupted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Lake, "ingest", lambda *_: None)
    with pytest.raises(RuntimeError, match="proves nothing"):
        recovery_drill.run_recovery_drill(
            create_df(
                spark,
                MESSAGE,
                [make_message(0, make_event()), make_message(9, make_event())],
            ),
            str(tmp_path),
        )


def test_catalog_takeover_is_idempotent_when_ingestion_is_retried(spark, tmp_path):
    tables = {
        "sensor_raw": [make_bronze_row(0, "a")],
        "sensor_clean": [make_silver_row("b")],
    }
    data_dir = write_snapshot(
        tmp_path,
        **tables,
        sensor_messages=[make_message(1, make_event("c")), make_message(2, None)],
    )
    create_namespace(spark, "moved", str(tmp_path / "warehouse"))
    table_names = {layer: f"moved.{layer}" for layer in ("bronze", "silver", "gold")}
    for _ in range(2):
        counts_df = catalog_takeover_run(
            spark, data_dir, **table_names, root=str(tmp_path / "root"), as_of=at()
        )
        assert values(counts_df, "layer", "row_count") == [
            ("bronze", 1),
            ("bronze", 2),
            ("gold", 3),
            ("silver", 3),
        ]
        remove_last_commit(tmp_path / "root/progress/bronze")
    assert values(
        spark.sql("FROM moved.gold SELECT * WHERE event_day = '2025-10-30'"),
        "sensor_id",
    ) == ["a", "b", "c"]
    assert all(
        list_data_files(tmp_path / "root/dashboards" / name) for name in DASHBOARDS
    )


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_single_file_backlog_is_split_across_tasks_for_caching_and_deduplication(
    spark, tmp_path, monkeypatch
):
    create_namespace(spark, "backlog", str(tmp_path / "warehouse"))
    lake = Lake.under(
        spark, str(tmp_path / "root"), bronze_table=f"{CATALOG_PREFIX}backlog.bronze"
    )
    original_process = CleaningJob.process
    original_append = lake.silver.append
    input_sizes = []
    deduplicated_sizes = []

    def spy_on_process(job, rows, batch):
        input_sizes.extend(count_rows_per_partition(rows))
        original_process(job, rows, batch)

    def spy_on_append(rows, among):
        deduplicated_sizes.extend(count_rows_per_partition(rows))
        original_append(rows, among)

    monkeypatch.setattr(CleaningJob, "process", spy_on_process)
    monkeypatch.setattr(lake.silver, "append", spy_on_append)
    settings = {
        "spark.gaugehouse.splitBytes": 16_384,
        "spark.gaugehouse.taskRows": 1000,
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    backlog = (
        make_bronze_row(offset, "a", at(milliseconds=offset))
        for offset in range(20_000)
    )
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with scoped_settings(spark, settings):
        lake.bronze.append(create_df(spark, BRONZE, backlog))
        lake.clean()
    assert len(list_data_files(tmp_path / "warehouse")) == 1
    assert (
        sum(input_sizes)
        == sum(deduplicated_sizes)
        == lake.silver.read().count()
        == 20_000
    )
    assert max(input_sizes) < 2500 and max(deduplicated_sizes) < 1500
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )
