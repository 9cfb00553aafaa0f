"""Tests that streaming results do not depend on arrival order, batch boundaries, restarts or retries."""

import random
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gaugehouse import crosscheck
from gaugehouse.functions.instants import HOUR, SECOND
from gaugehouse.layers.gold import aggregate_readings
from gaugehouse.layers.quarantine import QUARANTINE_SCHEMA, start_quarantine
from gaugehouse.plans import always_on
from gaugehouse.plans.medallion import Lake
from gaugehouse.schemas import GOLD, MESSAGE, SILVER
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import Feed
from gaugehouse.streaming.clean_stream import (
    clean_readings,
    start_clean_stream,
    stream_dedup_readings,
)
from gaugehouse.streaming.downtime import DowntimeAlerts
from gaugehouse.streaming.gold_stream import start_final_metrics
from gaugehouse.streaming.heavy_senders import senders_table, start_heavy_senders
from gaugehouse.streaming.latest_state import start_latest_state, state_table
from gaugehouse.streaming.layer_latency import LayerLatency
from gaugehouse.streaming.limit_alerts import LIMIT_ALERT, start_limit_alerts
from gaugehouse.streaming.malfunctions import malfunction_view
from gaugehouse.streaming.runner import Batch, StreamRun
from gaugehouse.streaming.sessions import ReportingSessions
from gaugehouse.streaming.sliding_metrics import sliding_metrics_view
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    list_data_files,
    make_event,
    remove_last_commit,
    create_df,
    make_message,
    query,
    collect_records,
    make_silver_row,
    values,
)

NUM_BATCHES = 3


class IncrementalJobRunner:
    """Feeds snapshot tables to a streaming job in batches of randomly ordered rows, restarting it for each batch."""

    def __init__(self, spark: SparkSession, data_dir: str, work: Path) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.work = work
        self.out = str(work / "out")

    def through(self, start_query, *tables: snapshot.SnapshotTable) -> None:
        feeds = [
            Feed(self.spark, str(self.work / table.name), table.schema)
            for table in tables
        ]
        for batch_index in range(NUM_BATCHES):
            for table, feed in zip(tables, feeds, strict=True):
                rows = pq.read_table(table.path(self.data_dir)).to_pylist()
                random.Random(table.name).shuffle(rows)
                append_to_feed(feed, *rows[batch_index::NUM_BATCHES])
            streams = [feed.stream() for feed in feeds]
            start_query(
                *streams, StreamRun(str(self.work / "checkpoint"))
            ).awaitTermination()
            if batch_index == 1:
                remove_last_commit(self.work / "checkpoint")


def append_to_feed(feed: Feed, *rows: dict) -> None:
    feed_dir = Path(feed.path)
    feed_dir.mkdir(exist_ok=True)
    temp_file = feed_dir / ".draft"
    pq.write_table(create_arrow_table(feed.schema, rows), temp_file)
    temp_file.rename(feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


def latest_state(trickle: IncrementalJobRunner) -> DataFrame:
    table = state_table(trickle.spark, trickle.out)
    trickle.through(lambda df, run: start_latest_state(df, table, run), snapshot.SILVER)
    return table.read()


def sliding_metrics(trickle: IncrementalJobRunner) -> DataFrame:
    view = sliding_metrics_view(trickle.spark, trickle.out, period=12 * HOUR)
    trickle.through(view.start, snapshot.SILVER)
    return view.read()


def sessions(trickle: IncrementalJobRunner) -> DataFrame:
    job = ReportingSessions(trickle.spark, trickle.out, period=12 * HOUR)
    trickle.through(job.start, snapshot.SILVER)
    return job.read()


def downtime(trickle: IncrementalJobRunner) -> DataFrame:
    job = DowntimeAlerts(trickle.spark, trickle.out)
    trickle.through(job.start, snapshot.SILVER)
    return job.read()


def malfunctions(trickle: IncrementalJobRunner) -> DataFrame:
    view = malfunction_view(trickle.spark, trickle.out)
    trickle.through(view.start, snapshot.DEAD_LETTERS)
    return view.read()


def latency(trickle: IncrementalJobRunner) -> DataFrame:
    job = LayerLatency(trickle.spark, trickle.out, period=12 * HOUR)
    trickle.through(job.start, snapshot.BRONZE, snapshot.SILVER)
    return job.read()


def limit_alerts(trickle: IncrementalJobRunner) -> DataFrame:
    locations_df = snapshot.LOCATIONS.read(trickle.spark, trickle.data_dir)
    trickle.through(
        lambda df, run: start_limit_alerts(df, locations_df, trickle.out, run),
        snapshot.SILVER,
    )
    return Feed(trickle.spark, trickle.out, LIMIT_ALERT).read()


def quarantine(trickle: IncrementalJobRunner) -> DataFrame:
    trickle.through(
        lambda df, run: start_quarantine(df, trickle.out, run), snapshot.MESSAGES
    )
    return Feed(trickle.spark, trickle.out, QUARANTINE_SCHEMA).read()


# Jobs keyed by the name of the SQL query that defines their expected final result.
JOBS = {
    "stream_latest_state": latest_state,
    "stream_sliding_location_metrics": sliding_metrics,
    "stream_reporting_sessions": sessions,
    "stream_downtime_alerts": downtime,
    "stream_malfunction_alerts": malfunctions,
    "stream_layer_latency": latency,
    "stream_limit_alerts": limit_alerts,
    "corrupt_payload_capture": quarantine,
}


@pytest.fixture(scope="module")
def results(side_by_side, snapshots, tmp_path_factory):
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    return side_by_side(
        lambda session, name: JOBS[name](
            IncrementalJobRunner(session, snapshots["awkward"], work_dirs[name])
        ).toArrow()
    )


@pytest.mark.parametrize("case", JOBS)
def test_results_match_sql_with_out_of_order_input_and_replayed_batch(
    case, results, snapshots
):
    assert_same_rows(
        results[case].result(), query(snapshots["awkward"], crosscheck.statement(case))
    )


@pytest.fixture
def topic(spark, tmp_path):
    return Feed(spark, str(tmp_path / "topic"), MESSAGE)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_clean_stream_emits_one_valid_row_per_key(spark, snapshots, name):
    events_sql = crosscheck.statement("message_events")
    is_valid_sql = crosscheck.statement("is_valid")
    actual = stream_dedup_readings(spark, snapshots[name]).toArrow()
    valid_events = query(
        snapshots[name], f"SELECT * FROM (\n{events_sql}) WHERE (\n{is_valid_sql})"
    )

    def get_key(row: dict) -> tuple:
        return row["sensor_id"], row["timestamp"]

    def serialize_row(row: dict) -> str:
        return str([str(row[column]) for column in actual.schema.names])

    assert sorted(map(get_key, collect_records(actual))) == sorted(
        set(map(get_key, collect_records(valid_events)))
    )
    assert set(map(serialize_row, collect_records(actual))) <= set(
        map(serialize_row, collect_records(valid_events))
    )


def test_dedup_state_survives_restart_and_expires_after_retention(
    spark, tmp_path, topic, run
):
    output = clean_readings(spark, str(tmp_path / "out"))

    def process_messages(*messages: dict) -> list:
        append_to_feed(topic, *messages)
        start_clean_stream(
            topic.stream(), output, run, retention=HOUR
        ).awaitTermination()
        return values(output.read(), "sensor_id", "ph")

    assert process_messages(
        make_message(0, make_event("a", ph=15.0)), make_message(1, make_event("a"))
    ) == [("a", 7.0)]
    remove_last_commit(tmp_path / "checkpoint")
    assert process_messages(
        make_message(2, make_event("a")),
        make_message(3, make_event("b", at(days=-900))),
    ) == [("a", 7.0), ("b", 7.0)]
    assert process_messages(
        make_message(4, make_event("a", ph=8.0), msg_time=at(hours=5))
    ) == [("a", 7.0), ("a", 8.0), ("b", 7.0)]


def test_future_dated_message_causes_no_data_loss_in_clean_stream(
    spark, tmp_path, topic, run
):
    output = clean_readings(spark, str(tmp_path / "out"))
    for offset, sent_at in enumerate([at(days=8), at(), at(minutes=1)]):
        append_to_feed(
            topic, make_message(offset, make_event(f"s{offset}"), msg_time=sent_at)
        )
        start_clean_stream(topic.stream(), output, run).awaitTermination()
    assert values(output.read(), "sensor_id") == ["s0", "s1", "s2"]


def test_ledger_does_not_grow_across_batches_in_same_period(spark, tmp_path):
    view = sliding_metrics_view(spark, str(tmp_path))
    for batch_id in range(4):
        view.update(
            create_df(
                spark, SILVER, [make_silver_row("a", at(minutes=10, seconds=batch_id))]
            ),
            Batch("stream", batch_id),
        )
    assert [
        pq.read_metadata(file).num_rows for file in list_data_files(tmp_path / "ledger")
    ] == [1]
    assert values(view.read(), "event_count") == [4] * 5


def test_open_windows_survive_restart_and_closed_windows_are_evicted(
    spark, tmp_path, run
):
    silver = Feed(spark, str(tmp_path / "silver"), SILVER)
    gold = Feed(spark, str(tmp_path / "gold"), GOLD)
    for minutes in ([0.5, 1.5, 6], [0.7, 1.7, 7]):
        append_to_feed(
            silver, *(make_silver_row("a", at(minutes=minute)) for minute in minutes)
        )
        job = start_final_metrics(silver.stream(), gold, run)
        job.awaitTermination()
    assert values(gold.read(), "window_start", "event_count") == [
        (at(), 1),
        (at(minutes=1), 2),
    ]
    assert job.lastProgress.stateOperators[0].numRowsTotal == 2


def test_detects_heavy_hitters_when_keys_far_outnumber_counters(
    spark, tmp_path, topic, run
):
    keys = (
        [b"flood"] * 6000
        + [b"\xff"] * 200
        + [b"below"] * 95
        + [b"%d" % n for n in range(13_705)]
    )
    random.Random(3).shuffle(keys)
    table = senders_table(spark, str(tmp_path / "senders"))
    for batch_keys in (keys[::2], [None, *keys[1::2]]):
        append_to_feed(
            topic, *(make_message(0, None, msg_key=key) for key in batch_keys)
        )
        job = start_heavy_senders(topic.stream(), table, run)
        job.awaitTermination()
    actual = collect_records(table.read())
    exact_counts = Counter(keys)
    assert {row["msg_key"] for row in actual} == {b"flood", b"\xff"}
    assert all(
        abs(row["messages"] - exact_counts[row["msg_key"]]) <= 100 for row in actual
    )
    assert {row["total_messages"] for row in actual} == {20_000}
    assert job.lastProgress.stateOperators[0].numRowsTotal == 1


def test_always_on_mode_updates_every_layer_while_running(spark, tmp_path, topic):
    lake = Lake.under(
        spark, str(tmp_path / "lake"), folder_minutes=always_on.FOLDER_MINUTES
    )
    first_batch = [
        make_event("a"),
        make_event("a", ph=15.0),
        make_event("future", at(days=4000)),
    ]
    second_batch = [
        make_event("a"),
        make_event("a", at(seconds=1), temperature=20.25),
        make_event("late", at(days=-9)),
    ]
    with always_on.running(
        topic.stream(), lake, refresh_every=2 * SECOND, merge_after=HOUR
    ) as stages:
        for events in (first_batch, second_batch):
            previous_bookmark, deadline = lake.bookmark.load(), time.monotonic() + 120
            append_to_feed(
                topic,
                *(
                    make_message(offset, payload)
                    for offset, payload in enumerate(events)
                ),
            )
            for stage in stages.values():
                stage.processAllAvailable()
            while (bookmark := lake.bookmark.load()) == previous_bookmark or bookmark[
                1
            ] < 2:
                assert time.monotonic() < deadline
                time.sleep(0.2)
            assert_same_rows(
                lake.gold.read().drop("_processed_at"),
                aggregate_readings(lake.silver.read()),
            )
    assert [
        layer.read().count() for layer in (lake.bronze, lake.silver, lake.letters)
    ] == [6, 4, 1]
    assert values(lake.live_metrics(since=at()), "sensor_id", "avg_temperature") == [
        ("a", 20.13),
        ("future", 20.0),
    ]
    assert not spark.streams.active
