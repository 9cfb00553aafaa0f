"""Snapshots: directories that store each table as a ``<table>.parquet`` file or directory.

A deployment's root directory has the same structure. Every job and report has a
``(spark, data_dir)`` entry point that runs it against a snapshot. These entry points never modify
the snapshot: a job that updates a table does a dry run on a copy in scratch storage.

Tables stored elsewhere, in a catalog or a Kafka topic, are read from the address in the session
setting ``spark.gaugehouse.address.<table>``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugehouse import schemas
from gaugehouse.sources.files import Folder
from gaugehouse.sources.layouts import BRONZE_LAYOUT, GOLD_LAYOUT, SILVER_LAYOUT, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.tables import (
    CATALOG_PREFIX,
    ReadableTable,
    Table,
    UnpartitionedTable,
    open_table,
)
from gaugehouse.sources.topics import KAFKA_SCHEME, KafkaTopic, as_letters


@dataclass(frozen=True)
class SnapshotTable:
    """A table in a snapshot. The bronze, silver and gold tables have a ``layout``."""

    name: str
    schema: StructType
    layout: Layout | None = None

    @property
    def address_setting(self) -> str:
        return f"spark.gaugehouse.address.{self.name}"

    def path(self, data_dir: str) -> str:
        """Return this table's path within the snapshot at ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return (
            bool(spark.conf.get(self.address_setting, None))
            or Folder(spark, self.path(data_dir)).exists()
        )

    def open(self, spark: SparkSession, data_dir: str) -> ReadableTable:
        """Open a layer with its evolved schema. Time-range reads list only the required partitions."""
        return self._table(spark, data_dir) or UnpartitionedTable(
            self.read(spark, data_dir), self.layout.partitions.time
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table using its declared schema."""
        address = self._address(spark, data_dir)
        if address.startswith(KAFKA_SCHEME):
            return self._from_topic(KafkaTopic.at(address).read(spark))
        if table := self._table(spark, data_dir):
            return table.read().select(self.schema.names)
        return spark.read.schema(self.schema).parquet(address, recursiveFileLookup=True)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream, starting from the beginning."""
        address = self._address(spark, data_dir)
        if address.startswith(KAFKA_SCHEME):
            return self._from_topic(KafkaTopic.at(address).stream(spark))
        if table := self._table(spark, data_dir):
            return table.stream().select(self.schema.names)
        parent, _, name = address.rpartition("/")
        if Folder(spark, parent or ".").has_file(name):
            # The file stream source rejects a single file path, but accepts a glob matching that file.
            address = f"{address.removesuffix(name)}{{{name}}}"
        return spark.readStream.schema(self.schema).parquet(
            address, recursiveFileLookup=True
        )

    def copy(self, spark: SparkSession, data_dir: str, path: str) -> ParquetTable:
        """Copy this layer of the snapshot to a new table at ``path``."""
        table = ParquetTable(spark, path, self.layout)
        table.load(self.read(spark, data_dir))
        return table

    def _address(self, spark: SparkSession, data_dir: str) -> str:
        return spark.conf.get(self.address_setting, None) or self.path(data_dir)

    def _table(self, spark: SparkSession, data_dir: str) -> Table | None:
        address = self._address(spark, data_dir)
        table = self.layout and open_table(spark, address, self.layout)
        return (
            table
            if table and (address.startswith(CATALOG_PREFIX) or table.exists())
            else None
        )

    def _from_topic(self, messages: DataFrame) -> DataFrame:
        return as_letters(messages) if self.schema == schemas.DEAD_LETTER else messages


MESSAGES = SnapshotTable("sensor_messages", schemas.MESSAGE)
BRONZE = SnapshotTable("sensor_raw", schemas.BRONZE, BRONZE_LAYOUT)
SILVER = SnapshotTable("sensor_clean", schemas.SILVER, SILVER_LAYOUT)
GOLD = SnapshotTable("sensor_metrics_1min", schemas.GOLD, GOLD_LAYOUT)
DEAD_LETTERS = SnapshotTable("dead_letters", schemas.DEAD_LETTER)
REGISTRY = SnapshotTable("sensor_registry", schemas.REGISTRY)
LOCATIONS = SnapshotTable("sensor_locations", schemas.LOCATIONS)
CALIBRATIONS = SnapshotTable("sensor_calibrations", schemas.CALIBRATIONS)

TABLES = (
    MESSAGES,
    BRONZE,
    SILVER,
    GOLD,
    DEAD_LETTERS,
    REGISTRY,
    LOCATIONS,
    CALIBRATIONS,
)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each existing snapshot table as a temporary SQL view with the same name."""
    existing_tables = [table for table in TABLES if table.exists(spark, data_dir)]
    for table in existing_tables:
        df = (
            table.open(spark, data_dir).read()
            if table.layout
            else table.read(spark, data_dir)
        )
        df.createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]
