"""Schema validation and schema drift reports for producer payloads."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.columns import first_matching_condition_name
from gaugehouse.functions.json_text import is_rfc3339
from gaugehouse.functions.numbers import is_finite
from gaugehouse.functions.rules import LIMITS
from gaugehouse.operators.parsing import explode_fields
from gaugehouse.schemas import EVENT_COLUMNS, MEASURES, MESSAGE_KEY, STATUSES
from gaugehouse.sources import snapshot


def schema_violations(messages: DataFrame) -> DataFrame:
    """Return one row per message and ``field`` that violates the event schema, with the first failed ``rule``.

    This is stricter than cleaning and reads the raw payload, because a parsed row no longer shows
    whether a value was missing, null or of the wrong type, or which extra keys were present.
    """
    fields = explode_fields(messages, MESSAGE_KEY, expected=EVENT_COLUMNS)
    # The explode blocks filter pushdown, which would re-parse each field for every check.
    rule = F.explode(F.array(_first_violated_rule())).alias("rule")
    checked_fields = fields.select(
        *MESSAGE_KEY, F.ifnull("field", F.lit("")).alias("field"), rule
    )
    return checked_fields.filter(F.isnotnull("rule"))


def observed_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times for each top-level key and JSON type."""
    return (
        explode_fields(messages, ["msg_time"])
        .filter(F.isnotnull("field"))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field").isin(EVENT_COLUMNS))
    )


def event_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event contract violations by message, field and rule, so producers can fix them."""
    return schema_violations(snapshot.MESSAGES.read(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types observed in payloads, to detect producer schema drift early."""
    return observed_fields(snapshot.MESSAGES.read(spark, data_dir))


def _first_violated_rule() -> Column:
    field = F.col("field")
    json_type = F.col("json_type")
    text = F.col("text")
    # Failed casts are slow even with try_cast, so only JSON numbers are cast.
    number = F.when(json_type == "number", text).try_cast("double")
    is_measure = field.isin(*MEASURES)
    in_range = is_finite(number)
    for measure in MEASURES:
        limits = LIMITS.get(measure, (-math.inf, math.inf))
        in_range &= (field != measure) | number.between(*limits)
    return first_matching_condition_name(
        not_object=field.isNull(),
        extra=~field.isin(EVENT_COLUMNS),
        missing=json_type == "missing",
        type=json_type != F.when(is_measure, "number").otherwise("string"),
        format=(field == "timestamp") & ~is_rfc3339(text),
        range=is_measure & ~in_range,
        enum=(field == "status") & ~text.isin(*STATUSES),
    )
