"""Schema evolution for a new sensor type: add a measure to the event and bronze schemas without a rewrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import finite_or_null
from gaugehouse.layers.bronze import to_bronze
from gaugehouse.schemas import EVENT, with_measures
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.tables import evolve_schema


def measure_coverage(df: DataFrame, measure: str) -> DataFrame:
    """Return each sensor's ``row_count``, and the count (``measured_rows``) and ``mean`` of its finite values."""
    return df.groupBy("sensor_id").agg(
        F.count("*").alias("row_count"),
        F.count(finite_or_null(measure)).alias("measured_rows"),
        F.avg(finite_or_null(measure)).alias("mean"),
    )


def schema_add_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``co2_ppm`` to a copy of bronze, ingest the topic with the new schema and return coverage per sensor."""
    path = scratch_folder(spark, "bronze") / "bronze"
    bronze = snapshot.BRONZE.copy(spark, data_dir, path)
    event_schema = with_measures(EVENT, ["co2_ppm"])
    evolve_schema(bronze, event_schema)
    bronze.append(to_bronze(snapshot.MESSAGES.read(spark, data_dir), event_schema))
    coverage = measure_coverage(bronze.read(), "co2_ppm")
    return coverage.withColumnsRenamed(
        {"measured_rows": "co2_rows", "mean": "avg_co2_ppm"}
    )
