"""Tests that distributed operators match plain Python references and spread skewed keys across tasks."""

import math
import random
import re
from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugehouse.functions.instants import MINUTE
from gaugehouse.operators.asof import MAX_RANGE_JOIN_CHANGES, with_neighbours, asof_join
from gaugehouse.operators.bloom import BloomFilter
from gaugehouse.operators.clustering import fit_clusters
from gaugehouse.operators.graphs import connected_components
from gaugehouse.operators.linear import fit_linear_models
from gaugehouse.operators.quantiles import exact_quantiles
from gaugehouse.operators.series import (
    after,
    before,
    find_runs,
    cumulative,
    with_trailing_aggregates,
    with_running_aggregates,
    with_time_slices,
)
from gaugehouse.operators.smoothing import with_decayed_mean
from gaugehouse.session import HOT_GROUP_ROWS, scoped_settings
from gaugehouse.sources.files import Folder
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    collect_records,
    values,
)

SERIES_SCHEMA = "key string, time timestamp, label string, value double"


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[dict]]:
    """Return time-ordered rows by key: a dense series, a sparse one with multi-year gaps, and a single row."""
    rng = random.Random(5)
    minutes_by_key = {
        "dense": rng.sample(range(1500), 900),
        None: rng.sample(range(-9000, 9000), 60) + [-40_000_000, 6_000_000],
        "single": [60],
    }
    labels = [*"aaaaaaab", None]
    return {
        key: [
            {
                "key": key,
                "time": at(minutes=minute),
                "label": rng.choice(labels),
                "value": rng.gauss(0, 9),
            }
            for minute in sorted(minutes)
        ]
        for key, minutes in minutes_by_key.items()
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    return create_df(
        spark, SERIES_SCHEMA, (row for key_rows in series.values() for row in key_rows)
    ).repartition(3)


def test_running_aggregates_span_slices(rows, series):
    aggregates = {
        "total": cumulative(F.sum, "value"),
        "previous": before(F.max, "time"),
        "least_label_ahead": after(F.min, "label"),
    }
    expected = [
        row
        | {
            "total": math.fsum(r["value"] for r in key_rows[: i + 1]),
            "previous": key_rows[i - 1]["time"] if i else None,
            "least_label_ahead": min(
                filter(None, (r["label"] for r in key_rows[i + 1 :])), default=None
            ),
        }
        for key_rows in series.values()
        for i, row in enumerate(key_rows)
    ]
    assert_same_rows(
        with_running_aggregates(rows, ["key"], ["time"], **aggregates), expected
    )


def test_trailing_aggregates_span_slices_and_blocks(rows, series):
    expected = [
        key_rows[i] | {"highest": max(row["value"] for row in key_rows[i - 3 : i])}
        for key_rows in series.values()
        for i in range(3, len(key_rows))
    ]
    assert_same_rows(
        with_trailing_aggregates(rows, ["key"], "time", 3, highest=F.max("value")),
        expected,
    )


def test_runs_are_merged_across_slices(rows, series):
    expected = []
    for key, key_rows in series.items():
        runs = [
            (label, [row["time"] for row in run])
            for label, run in groupby(key_rows, itemgetter("label"))
        ]
        next_runs = [
            {"first_at": times[0], "label": label} for label, times in runs[1:]
        ] + [None]
        for (label, times), next_run in zip(runs, next_runs, strict=True):
            run_stats = {
                "first_at": times[0],
                "last_at": times[-1],
                "readings": len(times),
            }
            expected.append(
                {"key": key, "label": label, **run_stats, "next_run": next_run}
            )
    assert_same_rows(find_runs(rows, ["key"], ["label"], "time"), expected)


def test_neighbours_are_strictly_before_and_after(spark, rows, series):
    probes = [
        {"key": key, "time": at(minutes=m)}
        for key in (*series, "other")
        for m in (-99_999, 60, 700)
    ]
    neighbours_df = with_neighbours(
        create_df(spark, "key string, time timestamp", probes), rows, ["key"], "time"
    )

    def add_neighbour_times(probe: dict) -> dict:
        times = [row["time"] for row in series.get(probe["key"], [])]
        earlier = max((time for time in times if time < probe["time"]), default=None)
        later = min((time for time in times if time > probe["time"]), default=None)
        return probe | {"earlier": earlier, "later": later}

    actual_df = neighbours_df.selectExpr(
        "key", "time", "before.time AS earlier", "after.time AS later"
    )
    assert_same_rows(actual_df, map(add_neighbour_times, probes))


def test_asof_join_handles_keys_below_and_above_range_join_threshold(
    spark, rows, series
):
    minutes_by_key = {
        "dense": range(100, 1400, 7),
        "single": [0, 60, 60, 61],
        None: [0],
        "absent": [0],
    }
    assert (
        len(minutes_by_key["single"])
        < MAX_RANGE_JOIN_CHANGES
        < len(minutes_by_key["dense"])
    )
    changes = [
        {
            "key": key,
            "time": at(minutes=minute),
            "version": version,
            "rare": None if version % 9 else version,
        }
        for key, minutes in minutes_by_key.items()
        for version, minute in enumerate(minutes)
    ]

    def add_asof_values(row: dict) -> dict:
        applied_changes = [
            c
            for c in changes
            if row["key"] and c["key"] == row["key"] and c["time"] <= row["time"]
        ]
        non_null_values = {
            name: [c[name] for c in applied_changes if c[name] is not None]
            for name in ("version", "rare")
        }
        return row | {
            name: max(versions, default=None)
            for name, versions in non_null_values.items()
        }

    changes_df = create_df(
        spark, "key string, time timestamp, version long, rare long", changes
    )
    expected = [
        add_asof_values(row) for key_rows in series.values() for row in key_rows
    ]
    assert_same_rows(
        asof_join(rows.union(rows), changes_df, ["key"], "time"), 2 * expected
    )


def test_decayed_mean_matches_reference_over_long_time_spans(rows, series):
    def compute_decayed_mean(history: list[dict]) -> float:
        weights = [
            0.5 ** ((history[-1]["time"] - row["time"]) / MINUTE) for row in history
        ]
        return np.average([row["value"] for row in history], weights=weights)

    expected = [
        row | {"mean": compute_decayed_mean(key_rows[: i + 1])}
        for key_rows in series.values()
        for i, row in enumerate(key_rows)
    ]
    assert_same_rows(
        with_decayed_mean(rows, ["key"], "time", "value", MINUTE, "mean"), expected
    )


def test_running_aggregates_spread_hot_key_across_tasks(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(id * 4) AS time"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_running_aggregates(
            skewed_df, ["key"], ["time"], number=cumulative(F.sum, F.lit(1))
        )
        partition_counts = collect_records(
            numbered_df.groupBy(F.spark_partition_id()).agg(
                F.count("number").alias("rows")
            )
        )
    assert max(partition["rows"] for partition in partition_counts) < 25_000


def test_burst_within_one_hour_is_split_into_small_slices_without_changing_results(
    spark,
):
    burst_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'calm', NULL) AS key", "timestamp_millis(id) AS time", "id"
    )
    burst_df = burst_df.filter("key IS NULL OR id < 300")
    with scoped_settings(spark, {HOT_GROUP_ROWS.key: 1000}):
        slice_sizes = values(
            with_time_slices(burst_df, ["key"], "time")
            .groupBy("key", "_slice")
            .count(),
            "key",
            "count",
        )
        numbered_df = with_running_aggregates(
            burst_df, ["key"], ["time"], number=cumulative(F.sum, F.lit(1))
        )
    assert max(size for _, size in slice_sizes) <= 1000 and ("calm", 100) in slice_sizes
    assert (
        numbered_df.filter("key IS NULL AND number = id - id DIV 3").count() == 20_000
    )


@pytest.mark.parametrize("count", [12_000, 48_000])
def test_find_runs_bounds_rows_per_task_as_input_grows(spark, count):
    columns = [
        "id DIV 60 AS key",
        "timestamp_seconds(id * 420) AS time",
        "id DIV 3 AS label",
    ]
    with scoped_settings(spark, {"spark.gaugehouse.taskRows": 1000}):
        runs_df = find_runs(
            spark.range(count).selectExpr(*columns), ["key"], ["label"], "time"
        )
        runs = collect_records(runs_df.withColumn("task", F.spark_partition_id()))
        shuffles = re.findall(
            r"hashpartitioning\(.*, (\d+)\), (\w+)", get_physical_plan(runs_df)
        )
    assert Counter(run["readings"] for run in runs) == {3: count // 3}
    assert 3 * max(Counter(run["task"] for run in runs).values()) < 2000
    assert len(shuffles) == 2
    assert all(
        int(num_partitions) >= count // 1000 and origin == "REPARTITION_BY_NUM"
        for num_partitions, origin in shuffles
    )


def test_quantiles_of_hot_groups_are_exact(spark):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(size=60_001),
        None: rng.integers(0, 3, 40_000) / 1,
        "small": [2.0, 5.0],
    }
    invalid_values = [None, math.nan, math.inf]
    records = (
        {"key": key, "value": value}
        for key, samples in groups.items()
        for value in [*samples, *invalid_values]
    )
    probabilities = {"least": 0.0, "p05": 0.05, "median": 0.5, "greatest": 1.0}
    with scoped_settings(spark, {HOT_GROUP_ROWS.key: 20_000}):
        quantile_specs = {
            name: ("value", probability) for name, probability in probabilities.items()
        }
        actual_df = exact_quantiles(
            create_df(spark, "key string, value double", records),
            ["key"],
            quantile_specs,
        )
    expected = (
        {"key": key}
        | {
            name: np.quantile(samples, probability)
            for name, probability in probabilities.items()
        }
        for key, samples in groups.items()
    )
    assert_same_rows(actual_df, expected)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((99, leaf) for leaf in range(50, 60)),
        (70, 70),
    ]
    actual_df = connected_components(
        create_df(spark, "a long, b long", ({"a": a, "b": b} for a, b in edges))
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys([*range(51, 60), 99], 50)
    assert values(actual_df, "node", "root") == sorted(expected.items())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    bloom_filter = BloomFilter(Folder(spark, str(tmp_path)), ["id"])
    bloom_filter.build(spark.range(50_000))
    hits_df = bloom_filter.screen(spark.range(100_000)).filter("maybe_seen")
    true_positives, false_positives = hits_df.agg(
        F.count_if(F.col("id") < 50_000), F.count_if(F.col("id") >= 50_000)
    ).first()
    assert true_positives == 50_000
    assert false_positives < 500
    assert sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < 50_000 * 2.5


def test_linear_models_match_numpy_least_squares(spark):
    rng = np.random.default_rng(6)
    features = rng.normal(size=(200, 2)) + [1000, 0]
    target = features @ [2, -3] + rng.normal(size=200)
    records = (
        {"key": 1, "a": a, "b": b, "y": y}
        for (a, b), y in zip(features, target, strict=True)
    )
    points_df = create_df(spark, "key int, a double, b double, y double", records)
    (model,) = collect_records(
        fit_linear_models(points_df, ["key"], "y", {"a": 0.0, "b": 0.0})
    )
    expected, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), features]), target)
    assert [model["intercept"], *model["slopes"]] == pytest.approx(expected)


def test_one_cluster_per_distinct_point_when_k_exceeds_distinct_points(spark):
    records = ({"id": i, "x": i % 3 / 1, "constant": 1.0} for i in range(30))
    points_df = create_df(spark, "id long, x double, constant double", records)
    assigned_df = fit_clusters(
        points_df, ["id"], ["x", "constant"], 6, restarts=1
    ).assign(points_df, "cluster")
    assert values(assigned_df.drop("id").distinct(), "x", "cluster") == [
        (0.0, 0),
        (1.0, 1),
        (2.0, 2),
    ]
