"""Migrate a deployment's bronze, silver and gold layers to catalog tables and run the pipeline on them."""

from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import to_utc_date
from gaugehouse.functions.rules import is_active
from gaugehouse.plans.medallion import Lake
from gaugehouse.reports.dashboards import DASHBOARDS
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from gaugehouse.sources.layouts import ByHash
from gaugehouse.sources.lease import exclusive
from gaugehouse.sources.metastore_table import create_namespace
from gaugehouse.sources.parquet_table import publish
from gaugehouse.sources.scratch import output_folder
from gaugehouse.sources.tables import CATALOG_PREFIX, Table


def load_once(source_df: DataFrame, table: Table, progress: Folder, layer: str) -> None:
    """Idempotently load ``source_df`` into an empty table, resuming the load if it was interrupted."""
    marker = f"loading-{layer}"
    state = progress.read_text(marker)
    if state == "begun":
        table.append(
            source_df.exceptAll(table.prepare().read().select(source_df.columns))
        )
    elif state is None:
        if not table.prepare().is_unwritten():
            raise FileExistsError(f"the table for {layer} has rows already")
        progress.write_text(marker, "begun")
        table.append(source_df)
    progress.write_text(marker, "done")


def migrate_snapshot(
    spark: SparkSession, snapshot_dir: str, lake: Lake, messages: DataFrame
) -> None:
    """Load the snapshot's layers into the tables of ``lake``, then run the pipeline on new messages."""
    layers = {
        "bronze": snapshot.BRONZE,
        "silver": snapshot.SILVER,
        "gold": snapshot.GOLD,
    }
    with exclusive(lake.progress):
        for layer, source in layers.items():
            load_once(
                source.read(spark, snapshot_dir),
                getattr(lake, layer),
                lake.progress,
                layer,
            )
    lake.run_once(messages)


def write_dashboards(lake: Lake, output_dir: str, as_of: datetime) -> None:
    """Write each dashboard to a table under ``output_dir``, overwriting its previous contents."""
    for name, dashboard in DASHBOARDS.items():
        dashboard_df = dashboard.show(getattr(lake, dashboard.layer).read, as_of)
        publish(dashboard_df, f"{output_dir}/{name}", ByHash(["location"], buckets=1))


def daily_layer_counts(lake: Lake) -> DataFrame:
    """Count rows, distinct sensors, events and active events per layer and UTC day."""

    def count_by_day(
        layer: str, time_col: str, event_count: Column, active_count: Column
    ) -> DataFrame:
        by_day = (
            getattr(lake, layer)
            .read()
            .groupBy(
                F.lit(layer).alias("layer"), to_utc_date(time_col).alias("event_day")
            )
        )
        return by_day.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sensor_id").alias("sensors"),
            event_count.alias("events"),
            active_count.alias("active_events"),
        )

    reading_counts = (
        count_by_day(layer, "timestamp", F.count("*"), F.count_if(is_active()))
        for layer in ("bronze", "silver")
    )
    gold_counts = count_by_day(
        "gold", "window_start", F.sum("event_count"), F.sum("active_count")
    )
    return reduce(DataFrame.union, [*reading_counts, gold_counts])


def catalog_takeover_run(
    spark: SparkSession,
    data_dir: str,
    bronze: str | None = None,
    silver: str | None = None,
    gold: str | None = None,
    root: str | None = None,
    as_of: datetime = datetime(2025, 11, 3, 7, tzinfo=UTC),
) -> DataFrame:
    """Migrate the layers to catalog tables, process the backlog, write the dashboards and return daily counts.

    Unnamed tables are created in a new namespace in scratch space. ``root`` holds the progress state,
    dead letters and dashboards; pass it with all three table names to rerun against the same tables.
    """
    work_dir = output_folder(spark, root, "takeover")
    table_names = {"bronze": bronze, "silver": silver, "gold": gold}
    namespace = f"gaugehouse_{uuid4().hex}"
    if not all(table_names.values()):
        if root:
            raise ValueError("a lasting root needs the names of all three tables")
        create_namespace(spark, namespace, work_dir / "warehouse")
    bronze, silver, gold = (
        CATALOG_PREFIX + (name or f"{namespace}.{layer}")
        for layer, name in table_names.items()
    )
    lake = Lake.under(spark, work_dir.path, silver, gold, bronze_table=bronze)
    migrate_snapshot(spark, data_dir, lake, snapshot.MESSAGES.stream(spark, data_dir))
    write_dashboards(lake, work_dir / "dashboards", as_of)
    return daily_layer_counts(lake)
