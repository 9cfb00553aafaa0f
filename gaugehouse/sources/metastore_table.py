"""Parquet tables in Spark's built-in catalog, which tracks names and partitions but lacks row-level operations."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gaugehouse.schemas import schema_of
from gaugehouse.session import scoped_settings
from gaugehouse.sources.catalog_table import quoted
from gaugehouse.sources.layouts import Layout
from gaugehouse.sources.parquet_table import ParquetTable, partition_folder_name


class MetastoreTable(ParquetTable):
    """A table that is read and written as ``namespace.name``. The namespace must exist.

    Data files are stored under the namespace location, and changes are staged as for any ``ParquetTable``.
    If the catalog entry is lost, as with the in-memory catalog, the table is re-registered from those files.
    """

    def __init__(self, spark: SparkSession, name: str, layout: Layout) -> None:
        *qualifiers, table_name = name.split(".")
        namespace = qualifiers[-1] if qualifiers else spark.catalog.currentDatabase()
        self.name = f"{quoted(namespace)}.{quoted(table_name)}"
        location_row = (
            spark.sql(f"DESCRIBE NAMESPACE {quoted(namespace)}")
            .filter("info_name = 'Location'")
            .first()
        )
        super().__init__(
            spark, f"{location_row.info_value}/{table_name.lower()}", layout
        )

    def prepare(self) -> "MetastoreTable":
        """Create and register the table if it does not exist, and finish publishing any pending commit."""
        super().prepare()
        self._register()
        return self

    def add_column(self, name: str, kind: DataType) -> None:
        """Add a nullable column without rewriting data files. The column is null for existing rows."""
        if name not in self.prepare().spark.table(self.name).columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMN {quoted(name)} {kind.simpleString()}"
            )
        super().add_column(name, kind)

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and newly appended rows. Rows in rewritten partitions are emitted again."""
        self._register()
        options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        return (
            self.spark.readStream.options(**options)
            .table(self.name)
            .select(self.schema.names)
        )

    def _register(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            return
        partition_types = self._folder_types()
        ddl = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}"
            for f in schema_of(self.schema, **partition_types)
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) USING parquet OPTIONS (compression 'snappy') "
            f"PARTITIONED BY ({', '.join(partition_types)}) LOCATION {_text(self.folder.path)}"
        )
        if not self.is_unwritten():
            self.spark.catalog.recoverPartitions(self.name)

    def _scan(self, partitions: list[str], schema: StructType) -> DataFrame:
        self._register()
        self.spark.catalog.refreshTable(self.name)
        segments = (
            partition_folder_name(name, F.col(name))
            for name in self.layout.partitions.types
        )
        path_prefixes = accumulate(
            segments, lambda prefix, segment: F.concat_ws("/", prefix, segment)
        )
        return self.spark.table(self.name).filter(
            F.arrays_overlap(F.array(F.lit(""), *path_prefixes), F.lit(partitions))
        )

    def _save(self, output_df: DataFrame, mode: str) -> None:
        self._register()
        with scoped_settings(
            output_df.sparkSession,
            {"spark.sql.sources.partitionOverwriteMode": "dynamic"},
        ):
            output_df.write.insertInto(self.name, overwrite=mode == "overwrite")


def create_namespace(spark: SparkSession, name: str, path: str) -> None:
    """Create a namespace located at ``path`` if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(name)} LOCATION {_text(path)}")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
