"""Real-time alerts for temperatures outside their location's allowed range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.layers.enrichment import with_temperature_breach_side
from gaugehouse.schemas import DOUBLE, TIMESTAMP, STRING, schema_of
from gaugehouse.sources import snapshot
from gaugehouse.sources.feeds import Feed
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.streaming.runner import StreamRun

LIMIT_ALERT = schema_of(
    sensor_id=STRING,
    timestamp=TIMESTAMP,
    location=STRING,
    temperature=DOUBLE,
    side=STRING,
    limit_value=DOUBLE,
)


def find_limit_breaches(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return readings outside their location's limits, with the ``side`` and the breached limit."""
    breached_limit = F.when(F.col("side") == "low", F.col("low_limit")).otherwise(
        F.col("high_limit")
    )
    breaches = with_temperature_breach_side(readings, locations).filter(
        F.isnotnull("side")
    )
    return breaches.withColumn("limit_value", breached_limit).select(
        LIMIT_ALERT.fieldNames()
    )


def start_limit_alerts(
    readings: DataFrame, locations: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Append limit breaches from a silver stream to the feed at ``path``. The query is stateless."""
    alerts = Feed(readings.sparkSession, path, LIMIT_ALERT)
    return run.to_feed(find_limit_breaches(readings, locations), alerts)


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver and return one alert per reading outside its location's temperature range."""
    work_dir = scratch_folder(spark, "limits")
    start_limit_alerts(
        snapshot.SILVER.stream(spark, data_dir),
        snapshot.LOCATIONS.read(spark, data_dir),
        work_dir / "alerts",
        StreamRun(work_dir / "checkpoint"),
    ).awaitTermination()
    return Feed(spark, work_dir / "alerts", LIMIT_ALERT).read()
