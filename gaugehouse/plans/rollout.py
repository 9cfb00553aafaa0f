"""Schema evolution: add a new sensor type's measure to bronze, silver and gold."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.rules import BASIC_RULES, InRange
from gaugehouse.layers.gold import add_metrics
from gaugehouse.layers.metrics import STATISTICS
from gaugehouse.plans.medallion import Lake
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import scratch_folder


def new_measure_rollout(
    spark: SparkSession,
    data_dir: str,
    measure: str = "co2_ppm",
    low: float = 0.0,
    high: float = 1200.0,
    statistics: str = ",".join(STATISTICS),
) -> DataFrame:
    """Load the topic with an additional measure into copies of silver and gold, and return the evolved gold table.

    The measure is optional, but readings with a value outside ``low`` to ``high`` are rejected. Gold gets
    a column for each of the comma-separated ``statistics``, which is null in rows with no new readings.
    """
    root = scratch_folder(spark, "rollout").path
    for layer in (snapshot.SILVER, snapshot.GOLD):
        layer.copy(spark, data_dir, layer.path(root))
    lake = Lake.under(spark, root, measures=[measure])
    # Assume that all existing silver readings have already been aggregated into gold.
    lake.bookmark.save(datetime.now(UTC), rows=0)
    add_metrics(lake.gold, measure, statistics.split(","))
    rules = BASIC_RULES.including(InRange(measure, low, high, optional=True))
    lake.run_once(snapshot.MESSAGES.stream(spark, data_dir), rules)
    return lake.gold.read().drop("_processed_at")
