"""Detect sensors whose readings are all rejected because they report pressure in a unit other than hPa.

To recover those readings, add a calibration entry with the proposed gain and run a backfill.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.rules import LIMITS
from gaugehouse.layers.dead_letters import parse_dead_letters
from gaugehouse.schemas import READING_KEY
from gaugehouse.sources import snapshot

# Conversion factors to hPa. mmHg is excluded because its values look like hPa at high altitude.
PRESSURE_UNITS = {
    "Pa": 0.01,
    "kPa": 10.0,
    "inHg": 33.8639,
    "psi": 68.9476,
    "bar": 1000.0,
}


def detect_wrong_pressure_units(
    dead_letters: DataFrame, min_readings: int = 3
) -> DataFrame:
    """Return, per sensor, each ``unit`` that puts at least ``min_readings`` rejected pressures in range.

    ``gain`` converts that unit to hPa. Duplicate dead letters for the same reading count once.
    """
    unit_matches = (
        F.when(
            (F.col("pressure") * gain).between(*LIMITS["pressure"]),
            F.struct(F.lit(unit).alias("unit"), F.lit(gain).alias("gain")),
        )
        for unit, gain in PRESSURE_UNITS.items()
    )
    return (
        parse_dead_letters(dead_letters, *READING_KEY, "pressure")
        .select(*READING_KEY, F.coalesce(*unit_matches).alias("fit"))
        .dropna()
        .groupBy("sensor_id", "fit.unit", "fit.gain")
        .agg(
            F.count_distinct("timestamp").alias("readings"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .filter(F.col("readings") >= min_readings)
    )


def pressure_unit_suspects(
    spark: SparkSession, data_dir: str, min_readings: int = 3
) -> DataFrame:
    """Find the sensors rejected for reporting pressure in the wrong unit, and the gain that corrects it."""
    return detect_wrong_pressure_units(
        snapshot.DEAD_LETTERS.read(spark, data_dir), min_readings
    )
