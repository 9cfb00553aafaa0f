"""Subcommand implementations. Each function's parameters after ``spark`` become its CLI options."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.cli.options import (
    parse_report_arguments,
    resolve_rules,
    get_report_parameters,
)
from gaugehouse.cli.watchers import STREAMING_JOBS, StreamingJobContext
from gaugehouse.entry_points import discover_entry_points
from gaugehouse.functions.instants import MINUTE
from gaugehouse.functions.rules import InRange, RuleSet
from gaugehouse.layers.bronze import start_ingestion
from gaugehouse.layers.calibration import calibrate
from gaugehouse.layers.dead_letters import open_dead_letter_queue
from gaugehouse.layers.gold import (
    Bookmark,
    add_metrics,
    rebuild_gold,
    rebuild_gold_since,
    refresh_gold,
)
from gaugehouse.layers.silver import CleaningJob
from gaugehouse.maintenance.compaction import compact
from gaugehouse.maintenance.export import export_by_hour
from gaugehouse.maintenance.retention import ARCHIVE_LAYOUT, archive_expired_readings
from gaugehouse.plans import always_on
from gaugehouse.plans.backfill import reprocess_dead_letters
from gaugehouse.plans.medallion import Lake
from gaugehouse.plans.replay import replay
from gaugehouse.reports.dashboards import DASHBOARDS
from gaugehouse.schemas import BRONZE, CALIBRATIONS, with_measures
from gaugehouse.session import scoped_settings
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.files import Folder
from gaugehouse.sources.layouts import BRONZE_LAYOUT, GOLD_LAYOUT, SILVER_LAYOUT
from gaugehouse.sources.scratch import save
from gaugehouse.sources.snapshot import register_views
from gaugehouse.sources.tables import CATALOG_PREFIX, Table, open_table, evolve_schema
from gaugehouse.sources.topics import message_stream
from gaugehouse.streaming.runner import StreamRun

_DEFAULT_SHOW_ROWS = 50
_DASHBOARD_ALIASES = {
    "recent": "realtime_metrics",
    "health": "sensor_health",
    "trends": "historical_trends",
}


def run_layers(
    spark: SparkSession,
    source: str,
    root: str,
    bronze_table: str | None = None,
    silver: str | None = None,
    gold: str | None = None,
    letters: str | None = None,
    measure: Sequence[str] = (),
    metric: Sequence[tuple[str, list[str]]] = (),
    strict: bool = False,
    limit: Sequence[InRange] = (),
    window: timedelta = MINUTE,
    batch_limit: int | None = None,
    folder_minutes: int = 60,
) -> None:
    """Process new messages through bronze, silver and gold, then exit."""
    lake = Lake.under(
        spark, root, silver, gold, letters, measure, bronze_table, folder_minutes
    )
    _add_gold_metrics(lake.gold, metric)
    lake.run_once(
        message_stream(spark, source, batch_limit), resolve_rules(strict, limit), window
    )


def run_live(
    spark: SparkSession,
    source: str,
    root: str,
    bronze_table: str | None = None,
    silver: str | None = None,
    gold: str | None = None,
    letters: str | None = None,
    measure: Sequence[str] = (),
    metric: Sequence[tuple[str, list[str]]] = (),
    strict: bool = False,
    limit: Sequence[InRange] = (),
    batch_limit: int | None = None,
    folder_minutes: int = always_on.FOLDER_MINUTES,
    merge_after: timedelta | None = None,
) -> None:
    """Run ingestion, cleaning and gold aggregation continuously until one of them stops."""
    lake = Lake.under(
        spark, root, silver, gold, letters, measure, bronze_table, folder_minutes
    )
    _add_gold_metrics(lake.gold, metric)
    messages_df = message_stream(spark, source, batch_limit)
    rules = resolve_rules(strict, limit)
    with always_on.running(messages_df, lake, rules, merge_after=merge_after):
        spark.streams.awaitAnyTermination()


def run_ingestion(
    spark: SparkSession,
    source: str,
    bronze: str,
    checkpoint: str,
    bronze_format: str = "parquet",
    measure: Sequence[str] = (),
    every: timedelta | None = None,
    batch_limit: int | None = None,
) -> None:
    """Ingest messages from the topic into the bronze feed."""
    messages_df = message_stream(spark, source, batch_limit)
    feed = _open_bronze(spark, bronze, bronze_format, measure)
    start_ingestion(messages_df, feed, StreamRun(checkpoint, every)).awaitTermination()


def run_cleaning(
    spark: SparkSession,
    bronze: str,
    silver: str,
    letters: str,
    checkpoint: str,
    bronze_format: str = "parquet",
    measure: Sequence[str] = (),
    strict: bool = False,
    limit: Sequence[InRange] = (),
    every: timedelta | None = None,
) -> None:
    """Append new valid bronze readings to silver and route invalid ones to the dead-letter queue."""
    bronze_df = _open_bronze(spark, bronze, bronze_format, measure).stream()
    cleaning_job = _build_cleaning_job(
        spark, silver, letters, resolve_rules(strict, limit)
    )
    cleaning_job.follow(bronze_df, StreamRun(checkpoint, every))


def run_aggregation(
    spark: SparkSession,
    silver: str,
    gold: str,
    window: timedelta = MINUTE,
    bookmark: str | None = None,
    metric: Sequence[tuple[str, list[str]]] = (),
) -> None:
    """Aggregate silver by time window and upsert the results into gold."""
    tables = open_table(spark, silver, SILVER_LAYOUT), open_table(
        spark, gold, GOLD_LAYOUT
    )
    _add_gold_metrics(tables[1], metric)
    if bookmark:
        refresh_gold(*tables, Bookmark(Folder(spark, bookmark)), window=window)
    else:
        rebuild_gold(*tables, window)


def run_replay(
    spark: SparkSession,
    bronze: str,
    silver: str,
    letters: str,
    since: datetime,
    gold: str | None = None,
    window: timedelta = MINUTE,
    bronze_format: str = "parquet",
    measure: Sequence[str] = (),
    strict: bool = False,
    limit: Sequence[InRange] = (),
) -> None:
    """Delete silver rows from a timestamp onward, reprocess all of bronze, and rebuild gold if specified."""
    bronze_df = _open_bronze(spark, bronze, bronze_format, measure).stream()
    cleaning_job = _build_cleaning_job(
        spark, silver, letters, resolve_rules(strict, limit)
    )
    replay(bronze_df, cleaning_job, since)
    if gold:
        rebuild_gold_since(
            cleaning_job.silver, open_table(spark, gold, GOLD_LAYOUT), since, window
        )


def run_backfill(
    spark: SparkSession,
    letters: str,
    silver: str,
    out: str,
    strict: bool = False,
    limit: Sequence[InRange] = (),
    calibrations: str | None = None,
) -> None:
    """Revalidate dead letters, append the valid ones to silver, and write out those that still fail."""
    repair_fn = None
    if calibrations:
        calibrations_df = spark.read.schema(CALIBRATIONS).parquet(calibrations)
        repair_fn = partial(calibrate, calibrations=calibrations_df)
    silver_table = open_table(spark, silver, SILVER_LAYOUT)
    rules = resolve_rules(strict, limit)
    reprocess_dead_letters(
        open_dead_letter_queue(spark, letters).read(),
        silver_table,
        out,
        rules,
        repair_fn,
    )


def run_compaction(
    spark: SparkSession,
    bronze: str,
    out: str,
    bronze_format: str = "parquet",
    measure: Sequence[str] = (),
    ingested_since: datetime | None = None,
) -> None:
    """Compact the bronze feed into a table partitioned by day."""
    compact(_open_bronze(spark, bronze, bronze_format, measure), out, ingested_since)


def run_export(
    spark: SparkSession,
    bronze: str,
    out: str,
    bronze_format: str = "parquet",
    measure: Sequence[str] = (),
) -> None:
    """Export the bronze feed, partitioned by year, month, day and hour."""
    export_by_hour(_open_bronze(spark, bronze, bronze_format, measure).read(), out)


def run_retention(
    spark: SparkSession, silver: str, archive: str, before: datetime
) -> None:
    """Aggregate expired readings into the archive and delete them from silver."""
    silver_table = open_table(spark, silver, SILVER_LAYOUT)
    archive_expired_readings(
        silver_table, open_table(spark, archive, ARCHIVE_LAYOUT), before
    )


def run_watcher(
    spark: SparkSession,
    name: str,
    root: str,
    out: str,
    checkpoint: str,
    source: str | None = None,
    silver: str | None = None,
    letters: str | None = None,
    every: timedelta | None = None,
    batch_limit: int | None = None,
    batch_files: int | None = None,
    folder_minutes: int = 60,
) -> None:
    """Run a streaming metrics or alerting job against a deployment."""
    job = _lookup_choice(STREAMING_JOBS, name)
    if (batch_limit or batch_files) and not job.takes_capped_batches:
        raise SystemExit(
            f"{name} takes no batch cap, which would make it drop readings as late"
        )
    lake = Lake.under(spark, root, silver, letters=letters)
    run = StreamRun(checkpoint, every)
    ctx = StreamingJobContext(
        spark, root, lake, source, out, run, batch_limit, batch_files, folder_minutes
    )
    job.start(ctx).awaitTermination()


def show_watched(
    spark: SparkSession,
    name: str,
    watched: str,
    out: str | None = None,
    rows: int = _DEFAULT_SHOW_ROWS,
) -> None:
    """Show the metrics or alerts that a watch job has written so far."""
    _save_or_show(_lookup_choice(STREAMING_JOBS, name).read(spark, watched), out, rows)


def show_dashboard(
    spark: SparkSession,
    name: str,
    root: str | None = None,
    silver: str | None = None,
    gold: str | None = None,
    window: timedelta = MINUTE,
    as_of: datetime | None = None,
    out: str | None = None,
    rows: int = _DEFAULT_SHOW_ROWS,
) -> None:
    """Show a dashboard from its stored layer or, with --root, from all readings currently in silver."""
    dashboard = _lookup_choice(DASHBOARDS, _DASHBOARD_ALIASES.get(name, name))
    address, layout = (
        (gold, GOLD_LAYOUT) if dashboard.layer == "gold" else (silver, SILVER_LAYOUT)
    )
    if root:
        lake = Lake.under(spark, root, silver, gold)
        read_since = (
            partial(lake.live_metrics, window=window)
            if dashboard.layer == "gold"
            else lake.silver.read
        )
    elif address:
        read_since = open_table(spark, address, layout).read
    else:
        raise SystemExit(f"give --root or --{dashboard.layer}")
    _save_or_show(dashboard.show(read_since, as_of or datetime.now(UTC)), out, rows)


def run_report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    argument: Sequence[str] = (),
    table: Sequence[tuple[str, str]] = (),
    out: str | None = None,
    rows: int = _DEFAULT_SHOW_ROWS,
) -> None:
    """Run a report or model on a snapshot, or dry-run a job on a copy of it."""
    report = _lookup_choice(discover_entry_points(), name)
    with scoped_settings(spark, dict(table)):
        _save_or_show(
            report(spark, data_dir, **parse_report_arguments(report, argument)),
            out,
            rows,
        )


def run_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    table: Sequence[tuple[str, str]] = (),
    out: str | None = None,
    rows: int = _DEFAULT_SHOW_ROWS,
) -> None:
    """Run a SQL statement with the tables of a snapshot or deployment registered as views."""
    with scoped_settings(spark, dict(table)):
        register_views(spark, data_dir)
    _save_or_show(spark.sql(statement), out, rows)


def list_reports() -> None:
    """List the available reports and their parameters."""
    for name, report in discover_entry_points().items():
        print(
            f"{name}:",
            inspect.getdoc(report).splitlines()[0],
            *(f"[{param}]" for param in get_report_parameters(report)),
        )


COMMANDS: dict[str, Callable[..., None]] = {
    "run": run_layers,
    "live": run_live,
    "ingest": run_ingestion,
    "clean": run_cleaning,
    "aggregate": run_aggregation,
    "replay": run_replay,
    "backfill": run_backfill,
    "compact": run_compaction,
    "export": run_export,
    "retain": run_retention,
    "watch": run_watcher,
    "show": show_watched,
    "dashboard": show_dashboard,
    "report": run_report,
    "sql": run_statement,
    "list": list_reports,
}


def _open_bronze(
    spark: SparkSession, address: str, file_format: str, extra_measures: Sequence[str]
) -> Feed | Table:
    schema = with_measures(BRONZE, extra_measures)
    if not address.startswith(CATALOG_PREFIX):
        return Feed(spark, address, schema, file_format)
    evolve_schema(table := open_table(spark, address, BRONZE_LAYOUT), schema)
    return table


def _build_cleaning_job(
    spark: SparkSession, silver: str, letters: str, rules: RuleSet
) -> CleaningJob:
    return CleaningJob(
        open_table(spark, silver, SILVER_LAYOUT),
        open_dead_letter_queue(spark, letters),
        rules,
    )


def _lookup_choice(choices: Mapping, name: str):
    if name not in choices:
        raise SystemExit(f"unknown name {name!r}; choose from {', '.join(choices)}")
    return choices[name]


def _add_gold_metrics(gold: Table, metrics: Sequence[tuple[str, list[str]]]) -> None:
    for measure, statistics in metrics:
        add_metrics(gold, measure, statistics)


def _save_or_show(df: DataFrame, out: str | None, rows: int) -> None:
    if out:
        save(df, out)
    else:
        df.show(rows, truncate=False)
