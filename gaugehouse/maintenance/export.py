"""Export bronze partitioned by hour, so that a query for one hour scans only that partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.schemas import BRONZE
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByHour, Layout
from gaugehouse.sources.parquet_table import ParquetTable
from gaugehouse.sources.scratch import output_folder

_HOUR_PARTITION_PATTERN = r"/(year=\d+/month=\d\d/day=\d\d/hour=\d\d)/[^/]+\z"


def open_hourly_export(
    spark: SparkSession, path: str, schema: StructType = BRONZE
) -> ParquetTable:
    """Open the export at ``path``. Its ``read(since, until)`` prunes partitions outside that range."""
    return ParquetTable(spark, path, Layout(schema, ByHour("timestamp")))


def export_by_hour(bronze: DataFrame, path: str) -> ParquetTable:
    """Overwrite the export at ``path`` with ``bronze``. Rows with a null timestamp share one partition."""
    export = open_hourly_export(bronze.sparkSession, path, bronze.schema)
    export.replace_all(bronze)
    return export


def compute_partition_totals(export: ParquetTable) -> DataFrame:
    """Summarise each partition of the export, deriving the partition from the actual file paths."""
    file_stats = (
        export.read()
        .groupBy(F.col("_metadata.file_path").alias("file"), "sensor_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )
    partition_path = F.nullif(
        F.regexp_extract("file", _HOUR_PARTITION_PATTERN, 1), F.lit("")
    )
    return file_stats.groupBy(partition_path.alias("folder")).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def hourly_folder_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export bronze partitioned by year, month, day and hour, and summarise each partition."""
    bronze = snapshot.BRONZE.read(spark, data_dir)
    return compute_partition_totals(
        export_by_hour(bronze, output_folder(spark, path, "export").path)
    )
