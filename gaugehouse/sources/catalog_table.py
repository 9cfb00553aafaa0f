"""Catalog tables in a format that supports row-level operations, such as Apache Iceberg."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from gaugehouse.functions.instants import as_utc, in_time_range
from gaugehouse.sources.layouts import ByDay, ByHour, Layout
from gaugehouse.sources.pruning import TimeCoverage, MatchKeys

# Table properties that select snappy-compressed Parquet files.
_PROPERTIES = {
    "write.format.default": "parquet",
    "write.parquet.compression-codec": "snappy",
}
_TRANSFORMS = {ByDay: "days", ByHour: "hours"}


class CatalogTable:
    """A time-partitioned table, addressed as ``catalog.namespace.name``."""

    def __init__(
        self, spark: SparkSession, name: str, layout: Layout, provider: str = "iceberg"
    ) -> None:
        self.spark = spark
        self._plain_name = name
        self.name = ".".join(quoted(part) for part in name.split("."))
        self.layout = layout
        self.provider = provider
        self._time = layout.partitions.time

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def prepare(self) -> "CatalogTable":
        """Create the table if it does not exist."""
        if not self.exists():
            self.spark.sql(self.create_statement())
        return self

    @property
    def schema(self) -> StructType:
        """The current table schema, including columns added after creation."""
        return self.spark.table(self.name).schema

    def add_column(self, name: str, kind: DataType) -> None:
        """Add a nullable column without rewriting data files. The column is null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMN {quoted(name)} {kind.simpleString()}"
        )

    def companion(self, name: str, layout: Layout) -> "CatalogTable":
        """Return a companion table named after this one, so any job using this table can locate it."""
        return CatalogTable(
            self.spark, f"{self._plain_name}_{name}", layout, self.provider
        )

    def is_unwritten(self) -> bool:
        """Return whether the table is empty."""
        return self.read().isEmpty()

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the time range ``[since, until)``."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).filter(
            in_time_range(self._time, since, until)
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and newly appended rows."""
        reader = self.spark.readStream
        if max_files_per_batch:
            reader = reader.option(
                "streaming-max-files-per-micro-batch", max_files_per_batch
            )
        return reader.table(self.name)

    def read_processed_since(self, since: datetime) -> DataFrame:
        """Read rows whose ``_processed_at`` is at or after ``since``."""
        return self.read().filter(in_time_range("_processed_at", since, None))

    def read_around(self, rows: DataFrame, same: MatchKeys = ()) -> DataFrame:
        """Read existing rows within the ``TimeCoverage`` of ``rows``. The result may include extra rows."""
        return TimeCoverage(rows, self._time).narrow(self.read(), same)

    def append(self, rows: DataFrame, among: DataFrame | None = None) -> None:
        """Append ``rows``. The ``among`` hint is ignored because the table format manages the file layout."""
        self.layout.conform(rows, self.prepare().schema).write.insertInto(self.name)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing any existing rows with the same key."""
        updates_df = self.layout.conform(rows, self.prepare().schema)
        if self.layout.key_repeats:
            updates_df.sparkSession.sql(
                self.merge_statement(),
                changes=updates_df.select(*self.layout.key).distinct(),
            )
            self.append(updates_df)
        else:
            updates_df.sparkSession.sql(self.merge_statement(), changes=updates_df)

    def delete_between(self, since: datetime | None, until: datetime | None) -> None:
        """Delete rows in the time range ``[since, until)``. ``None`` means unbounded."""
        self.spark.sql(self.prepare().delete_statement(since, until))

    def merge_small_files(self, since: datetime | None, until: datetime) -> None:
        raise NotImplementedError(f"{self.name} is compacted by its own table format")

    def create_statement(self) -> str:
        """Build the CREATE TABLE statement from the layout."""
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            + (" NOT NULL" if field.name in self.layout.required else "")
            for field in self.layout.schema
        )
        transform = _TRANSFORMS[type(self.layout.partitions)]
        properties = ", ".join(
            f"'{key}' = '{value}'" for key, value in _PROPERTIES.items()
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING {self.provider} "
            f"PARTITIONED BY ({transform}({quoted(self._time)})) TBLPROPERTIES ({properties})"
        )

    def merge_statement(self) -> str:
        """Build the MERGE statement, with a ``{changes}`` placeholder for the source rows.

        If the key is not unique (``key_repeats``), the statement only deletes matching rows.
        """
        keys = map(quoted, self.layout.key)
        condition = " AND ".join(
            f"stored.{key} IS NOT DISTINCT FROM fresh.{key}" for key in keys
        )
        action = (
            "DELETE"
            if self.layout.key_repeats
            else "UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        )
        return f"MERGE INTO {self.name} AS stored USING {{changes}} AS fresh ON {condition} WHEN MATCHED THEN {action}"

    def delete_statement(self, since: datetime | None, until: datetime | None) -> str:
        """Build the DELETE statement for ``delete_between``."""
        predicates = [
            f"{quoted(self._time)} {operator} TIMESTAMP '{as_utc(bound).isoformat()}'"
            for operator, bound in ((">=", since), ("<", until))
            if bound is not None
        ]
        return f"DELETE FROM {self.name} WHERE {' AND '.join(predicates) or 'TRUE'}"


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
