"""Dead letter reports: counts, rejection reasons, and the valid readings before and after."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.instants import hour_start
from gaugehouse.functions.rules import BASIC_RULES, LIMITS, RuleSet
from gaugehouse.layers.dead_letters import parse_dead_letters
from gaugehouse.operators.asof import with_neighbours
from gaugehouse.schemas import READING_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import materialize


def with_rejection_reasons(
    dead_letters: DataFrame, rules: RuleSet = BASIC_RULES
) -> DataFrame:
    """Add the validated columns and ``reasons``; a dead letter that now passes gets the reason 'none'."""
    reasons = F.when(rules.passes(), F.lit(["none"])).otherwise(rules.reasons())
    return parse_dead_letters(dead_letters, *rules.rules).withColumn("reasons", reasons)


def count_dead_letters_by_reason(
    dead_letters: DataFrame, rules: RuleSet = BASIC_RULES
) -> DataFrame:
    """Count dead letters per message hour, sensor and reason; one with several reasons counts under each.

    ``distinct_letters`` counts duplicate payloads only once.
    """
    payloads = dead_letters.groupBy(hour_start("msg_time"), "msg_value").agg(
        F.count("*").alias("copies")
    )
    return (
        with_rejection_reasons(payloads, rules)
        .select(
            "hour_start", "sensor_id", F.explode("reasons").alias("reason"), "copies"
        )
        .groupBy("hour_start", "sensor_id", "reason")
        .agg(F.sum("copies").alias("letters"), F.count("*").alias("distinct_letters"))
    )


def sample_dead_letters(
    dead_letters: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` dead letters per first rejection reason, with each reason's total.

    Rows are ranked by a hash of the seed, Kafka partition and offset, so the sample does not depend on
    input order or partitioning. Spark keeps the lowest hashes in each task before the shuffle.
    """
    join_keys = ["msg_partition", "msg_offset"]
    reasons = materialize(
        with_rejection_reasons(dead_letters).select(
            *join_keys, F.col("reasons")[0].alias("reason")
        )
    )
    sample_window = Window.partitionBy("reason").orderBy(
        F.xxhash64(F.lit(seed), *join_keys), *join_keys
    )
    sampled = reasons.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= size
    )
    totals = reasons.groupBy("reason").agg(F.count("*").alias("letters"))
    # Materialize the sample so Spark knows it is small and avoids shuffling the payloads.
    with_payloads = materialize(sampled.join(totals, "reason")).join(
        dead_letters, join_keys
    )
    return with_payloads.select("reason", "draw", "letters", *join_keys, "msg_value")


def find_adjacent_valid_readings(
    dead_letters: DataFrame, silver: DataFrame
) -> DataFrame:
    """Join each rejected reading to the sensor's previous and next valid readings."""
    keyed_rejects = parse_dead_letters(dead_letters, *READING_KEY).dropna(
        subset=READING_KEY
    )
    rejects = materialize(
        keyed_rejects.groupBy(READING_KEY).agg(F.count("*").alias("letters"))
    )
    joined = with_neighbours(
        rejects, silver.select(*READING_KEY, *LIMITS), ["sensor_id"]
    )
    return joined.select(
        *rejects.columns,
        F.col("before.timestamp").alias("before_at"),
        *(F.col(f"before.{measure}").alias(f"before_{measure}") for measure in LIMITS),
        F.col("after.timestamp").alias("after_at"),
    )


def compare_rules(
    bronze: DataFrame,
    registry: DataFrame,
    proposed: RuleSet,
    current: RuleSet = BASIC_RULES,
) -> DataFrame:
    """Count, per sensor model, the bronze rows that become valid or invalid if ``proposed`` replaces ``current``."""
    passes_current = current.passes()
    passes_proposed = proposed.passes()
    counts = {
        "row_count": F.count("*"),
        "valid_now": F.count_if(passes_current),
        "newly_valid": F.count_if(passes_proposed & ~passes_current),
        "newly_invalid": F.count_if(passes_current & ~passes_proposed),
    }
    is_affected = F.col("newly_valid") + F.col("newly_invalid") > 0
    return (
        bronze.groupBy("sensor_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(registry.select("sensor_id", "model"), "sensor_id", "left")
        .groupBy("model")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count_if(is_affected).alias("sensors_hit"),
        )
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, lowest_pressure: float = 700.0
) -> DataFrame:
    """Preview the impact of a new lower pressure limit on each sensor model, before a replay."""
    proposed = BASIC_RULES.with_limits("pressure", low=lowest_pressure)
    bronze = snapshot.BRONZE.read(spark, data_dir)
    return compare_rules(bronze, snapshot.REGISTRY.read(spark, data_dir), proposed)


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dead letters per hour, sensor and reason."""
    return count_dead_letters_by_reason(snapshot.DEAD_LETTERS.read(spark, data_dir))


def dead_letter_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample dead letters for manual review, stratified by reason so that rare reasons are included."""
    return sample_dead_letters(snapshot.DEAD_LETTERS.read(spark, data_dir), size, seed)


def last_good_before_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the silver readings before and after each rejected one, to show when a fault began and ended."""
    dead_letters = snapshot.DEAD_LETTERS.read(spark, data_dir)
    return find_adjacent_valid_readings(
        dead_letters, snapshot.SILVER.read(spark, data_dir)
    )
