"""Discover recurring failure modes from sensor behaviour before and during each fault.

A fault is a run of consecutive hours in which most of a sensor's readings were unhealthy or rejected.
Faults are clustered on a few features, and each cluster is named after its most distinctive features,
so that a maintenance crew can distinguish, for example, a failing probe from a wrong unit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.instants import HOUR, hour_start, shift_timestamp
from gaugehouse.functions.rules import BASIC_RULES, LIMITS, is_within_clock_skew
from gaugehouse.layers.dead_letters import parse_dead_letters
from gaugehouse.models.features import build_hourly_features, value_at_hour_offset
from gaugehouse.operators.clustering import Clusters, fit_clusters
from gaugehouse.operators.series import merge_spans
from gaugehouse.schemas import READING_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import materialize, output_folder

# Maps each fault feature to the label used for patterns with a high value of that feature.
FAULT_FEATURES = {
    "log_hours": "long-lasting",
    "degraded_share": "reports degraded",
    "offline_share": "reports offline",
    "no_temperature_share": "gives no temperature",
    **{f"bad_{name}_share": f"{name} rejected" for name in LIMITS},
    "noise_during": "noisy",
    "noise_before": "noisy beforehand",
}
# Require several bad readings so that isolated glitches are not reported as faults.
MIN_BAD_READINGS = 3
_NOTABLE_Z_SCORE = 0.3


def find_faults(readings: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return one row per sensor fault with its features and its interval ``[started_at, ended_at)``."""
    count_cols = ["readings", "unhealthy", "offline", "temperatures", "rejected"]
    count_cols += [f"bad_{name}" for name in LIMITS]
    total_count = F.col("readings") + F.col("rejected")
    bad_count = F.col("unhealthy") + F.col("rejected")
    faulty_hours = (
        build_hourly_features(readings)
        .join(_count_hourly_rejects(dead_letters), ["sensor_id", "hour_start"], "full")
        .fillna(0, [*count_cols, "noise"])
        .withColumns(
            {
                "first_at": F.col("hour_start"),
                "last_at": F.col("hour_start"),
                "hours": F.lit(1),
                "lead_in": F.struct(
                    "hour_start",
                    F.zeroifnull(value_at_hour_offset("noise", -1)).alias("noise"),
                ),
            }
        )
        .filter(2 * bad_count > total_count)
    )
    aggregates = dict.fromkeys([*count_cols, "hours", "noise"], F.sum)
    faults = merge_spans(faulty_hours, ["sensor_id"], HOUR, lead_in=F.min, **aggregates)
    symptom_counts = {
        "degraded": F.col("unhealthy") - F.col("offline"),
        "offline": F.col("offline"),
        "no_temperature": F.col("readings") - F.col("temperatures"),
        **{f"bad_{name}": F.col(f"bad_{name}") for name in LIMITS},
    }
    return faults.filter(bad_count >= MIN_BAD_READINGS).select(
        "sensor_id",
        F.col("first_at").alias("started_at"),
        shift_timestamp("last_at", HOUR).alias("ended_at"),
        "readings",
        "rejected",
        F.log("hours").alias("log_hours"),
        *(
            (count / total_count).alias(f"{name}_share")
            for name, count in symptom_counts.items()
        ),
        F.round(F.col("noise") / F.col("hours"), 6).alias("noise_during"),
        F.round("lead_in.noise", 6).alias("noise_before"),
    )


def name_patterns(clusters: Clusters) -> list[str]:
    """Name each pattern after the features in which its centroid most exceeds the average fault."""

    def describe_centroid(centroid: list[float]) -> str:
        top_features = sorted(
            zip(centroid, clusters.features, strict=True), reverse=True
        )[:3]
        labels = [
            FAULT_FEATURES[feature]
            for z_score, feature in top_features
            if z_score >= _NOTABLE_Z_SCORE
        ]
        return ", ".join(labels) or "unremarkable"

    return [describe_centroid(centroid) for centroid in clusters.centres]


def discover_patterns(
    readings: DataFrame,
    dead_letters: DataFrame,
    registry: DataFrame,
    folder: Folder,
    count: int = 6,
) -> DataFrame:
    """Return each fault with its pattern and sensor model, and save the fitted clusters to ``folder``."""
    faults = materialize(find_faults(readings, dead_letters))
    clusters = fit_clusters(
        faults, ["sensor_id", "started_at"], list(FAULT_FEATURES), count
    )
    clusters.save(folder)
    pattern_names = F.lit(name_patterns(clusters)).cast("array<string>")
    return (
        clusters.assign(faults, "pattern_id")
        .withColumn("pattern", F.get(pattern_names, F.col("pattern_id")))
        .join(registry.select("sensor_id", "model", "firmware"), "sensor_id", "left")
    )


def fault_pattern_discovery(
    spark: SparkSession, data_dir: str, patterns: int = 6, path: str | None = None
) -> DataFrame:
    """Detect faults across the fleet and cluster them into recurring patterns."""
    return discover_patterns(
        snapshot.SILVER.read(spark, data_dir),
        snapshot.DEAD_LETTERS.read(spark, data_dir),
        snapshot.REGISTRY.read(spark, data_dir),
        output_folder(spark, path, "fault-patterns"),
        patterns,
    )


def _count_hourly_rejects(dead_letters: DataFrame) -> DataFrame:
    """Count distinct rejected readings per sensor and hour, in total and by invalid measure."""
    violations = {f"bad_{name}": ~BASIC_RULES.rules[name].passes() for name in LIMITS}
    return (
        parse_dead_letters(dead_letters, *READING_KEY, *LIMITS)
        .filter(F.isnotnull("sensor_id") & is_within_clock_skew("msg_time"))
        .groupBy(READING_KEY)
        .agg(
            *(
                F.bool_or(is_invalid).alias(name)
                for name, is_invalid in violations.items()
            )
        )
        .groupBy("sensor_id", hour_start())
        .agg(
            F.count("*").alias("rejected"),
            *(F.count_if(name).alias(name) for name in violations),
        )
    )
