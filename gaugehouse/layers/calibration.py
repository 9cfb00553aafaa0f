"""Correct each reading using the calibration in effect at its event time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.asof import asof_join
from gaugehouse.schemas import MEASURES, READING_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.layouts import ByDay
from gaugehouse.sources.parquet_table import publish
from gaugehouse.sources.scratch import output_folder


def calibrate(readings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Replace each measure with ``value * gain + shift`` and add the number of ``calibrations`` applied.

    An as-of join selects the calibration with the latest ``valid_from`` at or before the reading, breaking
    ties by the highest ``calibration_id``. Readings with a null sensor ID or timestamp are left unchanged.
    """
    calibration_struct = F.struct(
        "valid_from",
        "calibration_id",
        F.coalesce("gain", F.lit(1.0)).alias("gain"),
        F.coalesce("shift", F.lit(0.0)).alias("shift"),
    )
    measure_calibrations = calibrations.filter(F.col("metric").isin(*MEASURES)).select(
        "sensor_id",
        F.col("valid_from").alias("timestamp"),
        *(
            F.when(F.col("metric") == measure, calibration_struct).alias(f"_{measure}")
            for measure in MEASURES
        ),
    )

    def apply_calibration(measure: str) -> Column:
        value = F.col(measure)
        calibration = F.col(f"_{measure}")
        return F.coalesce(value * calibration["gain"] + calibration["shift"], value)

    applied_count = sum(F.isnotnull(f"_{measure}").cast("int") for measure in MEASURES)
    return (
        asof_join(readings, measure_calibrations, ["sensor_id"])
        .withColumns({measure: apply_calibration(measure) for measure in MEASURES})
        .select(*readings.columns, applied_count.alias("calibrations"))
    )


def calibrated_readings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Calibrate all silver readings as of their event time and write the result."""
    readings = snapshot.SILVER.read(spark, data_dir).select(*READING_KEY, *MEASURES)
    calibrated = calibrate(readings, snapshot.CALIBRATIONS.read(spark, data_dir))
    return publish(
        calibrated, output_folder(spark, path, "calibrated").path, ByDay("timestamp")
    )
