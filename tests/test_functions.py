"""Tests for data quality rules, exact rounding and timestamp arithmetic."""

import math
import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

from pyspark.sql import functions as F

from gaugehouse.functions.instants import (
    HOUR,
    MINUTE,
    ceil_timestamp,
    floor_timestamp,
    to_utc_date,
    format_utc_timestamp,
)
from gaugehouse.functions.numbers import round_metric, rounded_mean, rounded_percentage
from gaugehouse.functions.rules import BASIC_RULES, STRICT_RULES
from gaugehouse.schemas import EVENT
from tests.support import make_event, create_df, collect_records, values


def reasons(spark, rules, *overrides: dict) -> list[list[str]]:
    validated_df = create_df(
        spark, EVENT, (make_event() | override for override in overrides)
    ).select(rules.reasons().alias("reasons"), rules.passes().alias("passes"))
    rows = collect_records(validated_df)
    assert [row["passes"] for row in rows] == [not row["reasons"] for row in rows]
    return [row["reasons"] for row in rows]


def test_boundary_values_pass_and_unchecked_columns_are_ignored(spark):
    lower_bounds = {"humidity": 0.0, "pressure": 800.0, "ph": -0.0}
    upper_bounds = {"humidity": 100.0, "pressure": 1100.0, "ph": 14.0}
    unchecked = {
        "sensor_id": "",
        "temperature": math.nan,
        "location": None,
        "status": "?",
    }
    assert reasons(spark, BASIC_RULES, lower_bounds, upper_bounds, unchecked) == [
        [],
        [],
        [],
    ]


def test_null_nan_and_just_out_of_range_values_fail_in_rule_order(spark):
    out_of_range = {
        "humidity": math.nextafter(100, 101),
        "pressure": math.nextafter(800, 0),
    }
    actual = reasons(
        spark, BASIC_RULES, out_of_range, {"ph": math.nan}, dict.fromkeys(EVENT.names)
    )
    assert actual == [
        ["humidity", "pressure"],
        ["ph"],
        ["sensor_id", "timestamp", "humidity", "pressure", "ph"],
    ]


def test_with_limits_does_not_mutate_original_rules(spark):
    relaxed_rules = STRICT_RULES.with_limits("pressure", low=700.0)
    overrides = [
        {"pressure": 750.0},
        {"pressure": 1101.0, "temperature": math.inf, "status": "Active"},
    ]
    assert reasons(spark, relaxed_rules, *overrides) == [
        [],
        ["pressure", "temperature", "status"],
    ]
    assert reasons(spark, STRICT_RULES, overrides[0]) == [["pressure"]]


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def test_rounded_mean_matches_decimal_arithmetic_including_ties(spark):
    rng = random.Random(1)
    groups = [
        [
            round(rng.uniform(-30, 30), rng.choice([2, 2, 3, 7]))
            for _ in range(rng.choice([1, 2, 4]))
        ]
        for _ in range(2000)
    ]
    groups += [[1.005], [-1.005], [0.0049995], [20.12, 20.13], [1e12, 3e12]]
    groups += [
        *permutations([0.02, 1e9, -1e9, 0.0]),
        [1.0, 1e17, -1e17],
        [-3e15, 0.5],
        [999_999_999.995] * 20_000,
    ]
    groups += [[2e21, -2e21, 1.0], [4e21, 2e21]]
    rows = [
        {"group": group_id, "value": value}
        for group_id, group in enumerate(groups)
        for value in [*group, None, math.nan, -math.inf]
    ]
    grouped = (
        create_df(spark, "group long, value double", rows)
        .repartition(5)
        .groupBy("group")
    )
    actual = values(grouped.agg(rounded_mean("value").alias("mean")), "group", "mean")
    exact_means = (
        sum(round_half_up(Decimal(repr(value)), 6) for value in group) / len(group)
        for group in groups
    )
    assert [mean for _, mean in actual] == [
        float(round_half_up(mean, 2)) for mean in exact_means
    ]


def test_ties_round_away_from_zero_and_zero_denominator_returns_null(spark):
    metrics_df = spark.range(1).select(
        round_metric(F.lit(2.675)),
        round_metric(F.lit(-0.125)),
        rounded_percentage(F.lit(1), F.lit(800)),
        rounded_percentage(F.lit(0), F.lit(0)),
    )
    assert tuple(metrics_df.first()) == (2.68, -0.13, 0.13, None)


def test_timestamp_functions_use_utc_before_epoch_and_around_dst_change(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 30, 250_000, UTC),
        datetime(2025, 11, 2, 4, 0, tzinfo=UTC),
        datetime(2025, 11, 2, 5, 0, 0, 1, UTC),
    ]
    formatted_df = create_df(
        spark, "time timestamp", ({"time": time} for time in times)
    ).select(
        format_utc_timestamp("time").alias("text"),
        format_utc_timestamp(floor_timestamp("time", MINUTE)).alias("minute"),
        format_utc_timestamp(ceil_timestamp("time", HOUR)).alias("hour"),
        to_utc_date("time").cast("string").alias("day"),
    )
    assert values(formatted_df, *formatted_df.columns) == [
        (
            "1969-12-31 23:59:30.25",
            "1969-12-31 23:59:00",
            "1970-01-01 00:00:00",
            "1969-12-31",
        ),
        (
            "2025-11-02 04:00:00",
            "2025-11-02 04:00:00",
            "2025-11-02 04:00:00",
            "2025-11-02",
        ),
        (
            "2025-11-02 05:00:00.000001",
            "2025-11-02 05:00:00",
            "2025-11-02 06:00:00",
            "2025-11-02",
        ),
    ]
