"""Table types accepted by jobs, table address resolution, and schema evolution."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugehouse.functions.instants import in_time_range
from gaugehouse.schemas import event_schema_of
from gaugehouse.sources.catalog_table import CatalogTable
from gaugehouse.sources.layouts import Layout
from gaugehouse.sources.metastore_table import MetastoreTable
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.pruning import TimeCoverage, MatchKeys

CATALOG_PREFIX = "table:"


@dataclass(frozen=True)
class UnpartitionedTable:
    """A read-only table adapter for any DataFrame with a timestamp column, named by ``time``."""

    rows: DataFrame
    time: str = "timestamp"

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        return (
            self.rows.filter(in_time_range(self.time, since, until))
            if since or until
            else self.rows
        )

    def read_processed_since(self, since: datetime) -> DataFrame:
        return self.rows.filter(in_time_range("_processed_at", since, None))

    def read_around(self, batch_df: DataFrame, same: MatchKeys = ()) -> DataFrame:
        return TimeCoverage(batch_df, self.time).narrow(self.rows, same)


Table = ParquetTable | CatalogTable
ReadableTable = Table | UnpartitionedTable


def open_table(spark: SparkSession, address: str, layout: Layout) -> Table:
    """Open ``table:[catalog.]namespace.name`` as a catalog table, or any path as a Parquet table."""
    if not address.startswith(CATALOG_PREFIX):
        return ParquetTable(spark, address, layout)
    name = address.removeprefix(CATALOG_PREFIX)
    catalog = (
        name.partition(".")[0]
        if name.count(".") > 1
        else spark.catalog.currentCatalog()
    )
    catalog_table = CatalogTable(spark, name, layout)
    if (
        catalog != "spark_catalog"
        or spark.conf.get(f"spark.sql.catalog.{catalog}", "builtin") != "builtin"
    ):
        return catalog_table
    metastore_table = MetastoreTable(spark, name, layout)
    return (
        catalog_table
        if not metastore_table.exists() and catalog_table.exists()
        else metastore_table
    )


def evolve_schema(table: Table, source_schema: StructType) -> None:
    """Add any event columns in ``source_schema`` that are missing from a readings table.

    Existing files are not rewritten, so their rows return null for the new columns.
    """
    existing_columns = table.prepare().schema.names
    for field in event_schema_of(source_schema):
        if field.name not in existing_columns:
            table.add_column(field.name, field.dataType)
