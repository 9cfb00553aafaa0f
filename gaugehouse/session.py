"""SparkSession helpers and the library's tuning settings."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let all streams and batches share compiled code, instead of compiling the same plan again.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

PARQUET_SETTINGS = {
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without this, those filters use the hybrid Julian-Gregorian calendar, which omits ten days in 1582.
    "spark.sql.datetime.java8API.enabled": "true",
}


@dataclass(frozen=True)
class Setting:
    """An integer session setting. Settings affect query plans but never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Length of the slice of one sensor's time series that a single task sorts.
SLICE_SECONDS = Setting("spark.gaugehouse.sliceSeconds", 3600)
# Maximum rows per group that a task holds in memory; larger groups are split across tasks.
HOT_GROUP_ROWS = Setting("spark.gaugehouse.hotGroupRows", 200_000)
# Target rows per task for shuffles that are sized by row count.
TASK_ROWS = Setting("spark.gaugehouse.taskRows", 250_000)
# Bronze input split size per cleaning task, and therefore also the row group size in tables.
SPLIT_BYTES = Setting("spark.gaugehouse.splitBytes", 8 << 20)
# Maximum number of batch keys to broadcast, as 8-byte hashes, to prefilter existing rows in the batch's range.
BROADCAST_KEYS = Setting("spark.gaugehouse.broadcastKeys", 500_000)
# Number of a location's sensors per side of a correlation matrix tile.
TILE_SENSORS = Setting("spark.gaugehouse.tileSensors", 1000)


def build_session(
    app_name: str = "gaugehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended defaults. The jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into partitions that AQE will not coalesce, for compute-heavy work on small data."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """How many tasks share ``rows`` rows so that each gets about ``spark.gaugehouse.taskRows`` at most."""
    return math.ceil(rows / TASK_ROWS.get(spark))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply runtime settings within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    # The cache is short-lived, so compressing it would take longer than all of its reads.
    with scoped_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
