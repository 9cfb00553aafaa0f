"""Tests for report behavior the SQL cross-check does not cover: sort order, error bounds, sampling and query plans."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugehouse import crosscheck
from gaugehouse.layers.previews import dead_letter_json
from gaugehouse.reports import dashboards, rejects
from gaugehouse.reports.locations import roll_up_hierarchy
from gaugehouse.reports.outages import find_concurrent_outages
from gaugehouse.reports.spellings import find_misspelt_names
from gaugehouse.schemas import DEAD_LETTER, GOLD, LOCATIONS, MEASURES, REGISTRY, SILVER
from gaugehouse.sources import snapshot
from gaugehouse.sources.parquet_table import ParquetTable
from tests.support import (
    ENTRY_POINTS,
    assert_same_rows,
    at,
    make_event,
    create_df,
    make_dead_letter,
    parametrize_snapshots,
    get_physical_plan,
    query,
    collect_records,
    make_silver_row,
    values,
)

# Maps each dashboard to the expected sort key of its rows.
REPORT_SORT_KEYS = {
    "realtime_metrics": lambda row: -row["window_start"].timestamp(),
    "sensor_health": lambda row: (row["health_pct"] is None, row["health_pct"] or 0),
    "historical_trends": lambda row: (
        row["window_start"],
        row["location"] is None,
        row["location"] or "",
    ),
}


@pytest.fixture(scope="module")
def results(side_by_side, snapshots):
    return side_by_side(lambda session, case: case.result(session, snapshots))


@parametrize_snapshots(*REPORT_SORT_KEYS)
def test_dashboards_are_sorted(case, results):
    keys = list(
        map(REPORT_SORT_KEYS[case.name], collect_records(results[case].result()))
    )
    assert keys == sorted(keys)


@parametrize_snapshots("approx_active_sensors")
def test_distinct_counts_are_within_five_percent(case, results, snapshots):
    exact_counts_sql = """
        SELECT ['hour', 'day', NULL, 'all'][grouping(day, hour) + 1] AS grain, coalesce(hour, day) AS start,
               count(*), count(DISTINCT sensor_id), count(DISTINCT (sensor_id, timestamp))
        FROM (SELECT *, date_trunc('day', _ingested_at) AS day, date_trunc('hour', _ingested_at) AS hour
              FROM sensor_raw WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL)
        GROUP BY ROLLUP (day, hour)
    """
    actual, expected = (
        {
            (grain, start): counts
            for grain, start, *counts in (
                row.values() for row in collect_records(result)
            )
        }
        for result in (
            results[case].result(),
            query(snapshots[case.snapshot], exact_counts_sql),
        )
    )
    assert actual.keys() == expected.keys()
    for period, (row_count, *distinct_counts) in expected.items():
        assert actual[period] == [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]


@parametrize_snapshots("approx_measure_quantiles")
def test_quantile_estimates_are_observed_values_within_rank_error(
    case, results, snapshots
):
    columns = ", ".join(
        f"list({name}) FILTER (isfinite({name})) AS {name}" for name in MEASURES
    )
    grouped = query(
        snapshots[case.snapshot],
        f"SELECT location, {columns} FROM sensor_clean GROUP BY ALL",
    )
    values_by_group = {
        (row["location"], name): row[name]
        for row in collect_records(grouped)
        for name in MEASURES
        if row[name]
    }
    actual = collect_records(results[case].result())
    assert len(actual) == 5 * len(values_by_group)
    for row in actual:
        observed, estimate = (
            values_by_group[row["location"], row["measure"]],
            row["estimate"],
        )
        assert row["readings"] == len(observed)
        assert estimate in observed
        assert (
            sum(value < estimate for value in observed)
            <= len(observed) * (row["pct"] + 0.5) / 100 + 1
        )
        assert (
            sum(value <= estimate for value in observed)
            >= len(observed) * (row["pct"] - 0.5) / 100 - 1
        )


@parametrize_snapshots("approx_seen_keys")
def test_seen_keys_have_no_false_negatives_and_few_false_positives(
    case, results, snapshots
):
    expected_sql = """
        SELECT DISTINCT sensor_id, timestamp, _dedup_key IS NOT NULL AS seen
        FROM sensor_raw LEFT JOIN sensor_clean USING (sensor_id, timestamp)
        WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    """
    actual, expected = (
        {
            (sensor, time): flag
            for sensor, time, flag in (row.values() for row in collect_records(result))
        }
        for result in (
            results[case].result(),
            query(snapshots[case.snapshot], expected_sql),
        )
    )
    assert actual.keys() == expected.keys()
    confusion_matrix = Counter((expected[key], actual[key]) for key in expected)
    assert confusion_matrix[True, False] == 0 < confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 10


def test_dead_letter_sample_is_stratified_by_reason_and_deterministic_per_seed(spark):
    payloads = (
        [make_event(ph=15.0)] * 500 + [make_event(None, ph=15.0)] * 3 + [make_event()]
    )
    dlq_df = create_df(
        spark,
        DEAD_LETTER,
        (make_dead_letter(offset, payload) for offset, payload in enumerate(payloads)),
    )
    sampled_rows = collect_records(rejects.sample_dead_letters(dlq_df))
    sample_sizes = {("ph", 500): 20, ("sensor_id", 3): 3, ("none", 1): 1}
    assert {(row["reason"], row["letters"], row["draw"]) for row in sampled_rows} == {
        (*stratum, draw)
        for stratum, count in sample_sizes.items()
        for draw in range(1, count + 1)
    }
    offsets = {row["msg_offset"] for row in sampled_rows}
    assert len(offsets) == 24
    assert 5 <= sum(offset < 250 for offset in offsets) <= 15
    assert_same_rows(rejects.sample_dead_letters(dlq_df.repartition(7)), sampled_rows)
    assert (
        set(values(rejects.sample_dead_letters(dlq_df, seed=1), "msg_offset"))
        != offsets
    )


def test_dead_letter_json_round_trips_to_source_row(spark, snapshots):
    expected = query(snapshots["awkward"], crosscheck.statement("invalid_rows"))
    payload = F.from_json(
        "value", snapshot.BRONZE.schema.toDDL() + ", reasons array<string>"
    )
    assert_same_rows(
        dead_letter_json(spark, snapshots["awkward"]).select(
            F.inline(F.array(payload))
        ),
        expected,
    )


def test_misspelt_names_match_unicode_variants_but_not_different_letters(spark):
    raw_names = ["café", "CAFÉ\t", "cafe", None]
    readings_df = create_df(
        spark, SILVER, (make_silver_row("a", location=name) for name in raw_names)
    )
    lookup_dfs = create_df(spark, REGISTRY, []), create_df(
        spark, LOCATIONS, [{"location": "café"}]
    )
    assert values(
        find_misspelt_names(readings_df, *lookup_dfs), "sent_as", "listed_as"
    ) == [(raw_names[1], raw_names[0])]


def test_dashboard_pushes_down_time_filter_and_prunes_columns(spark, snapshots):
    plan = get_physical_plan(
        dashboards.health_by_sensor(
            snapshot.GOLD.read(spark, snapshots["sample"]), at()
        )
    )
    assert "GreaterThanOrEqual(window_start," in plan
    assert "temperature" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_json", 0),
        ("event_contract_check", 0),
        ("gold_1min", 1),
        ("chart_downsample", 1),
        ("measure_correlations", 1),
        ("status_episodes", 2),
        ("layer_reconciliation", 2),
    ],
)
def test_plans_stay_in_jvm_and_have_expected_shuffle_count(
    spark, snapshots, name, shuffles
):
    plan = get_physical_plan(ENTRY_POINTS[name](spark, snapshots["sample"]))
    operators = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert operators["Exchange"] == shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", operator)
    ]
    # Each payload is parsed once; only ambiguous payloads are parsed again, in their tagged form.
    assert (
        plan.count("from_json(StructField") - ("THEN from_json(StructField(|" in plan)
        <= 1
    )


def test_outage_excludes_sensor_whose_gap_starts_at_outage_end(spark):
    hours_by_sensor = {"a": [0, 3], "b": [0, 3], "c": [3, 6]}
    readings_df = create_df(
        spark,
        SILVER,
        (
            make_silver_row(name, at(hours=hour))
            for name, hours in hours_by_sensor.items()
            for hour in hours
        ),
    )
    registry_df = create_df(
        spark,
        REGISTRY,
        ({"sensor_id": name, "home_location": "hall"} for name in hours_by_sensor),
    )
    assert values(
        find_concurrent_outages(readings_df, registry_df), "ended_at", "sensors"
    ) == [(at(hours=3), 2)]


def test_overall_estimate_is_zero_for_empty_table(spark, snapshots):
    estimates_df = ENTRY_POINTS["approx_active_sensors"](spark, snapshots["empty"])
    assert values(estimates_df, *estimates_df.columns) == [("all", None, 0, 0, 0)]


def test_hierarchy_rollup_matches_brute_force_on_deep_trees_and_cycles(spark):
    rng = random.Random(1)
    parents = {f"p{n}": f"p{n - rng.randint(1, 12)}" for n in range(120)}
    parents |= {f"r{n}": f"r{(n + 1) % 3}" for n in range(3)} | {
        "p0": "r1",
        "p1": "r2",
        "alone": None,
        "own": "own",
    }
    placements = [
        (rng.choice([*parents, "unlisted"]), f"s{rng.randrange(25)}")
        for _ in range(150)
    ]
    descendants_by_location = {name: set() for name in parents}
    for name, ancestor in parents.items():
        while ancestor in parents and name not in descendants_by_location[ancestor]:
            descendants_by_location[ancestor].add(name)
            ancestor = parents[ancestor]
    expected = []
    for name, descendants in sorted(descendants_by_location.items()):
        sensors = [
            sensor
            for location, sensor in placements
            if location in descendants | {name}
        ]
        expected.append(
            (
                name,
                len(descendants | {name}),
                name in descendants,
                len(set(sensors)),
                2 * len(sensors),
                len(sensors),
            )
        )
    locations_df = create_df(
        spark,
        LOCATIONS,
        (
            {"location": name, "parent_location": parent}
            for name, parent in parents.items()
        ),
    )
    gold_rows = (
        {"location": location, "sensor_id": sensor, "event_count": 2, "active_count": 1}
        for location, sensor in placements
    )
    totals_df = roll_up_hierarchy(locations_df, create_df(spark, GOLD, gold_rows))
    assert values(totals_df, *totals_df.columns) == expected


def test_hierarchy_rollup_handles_chain_and_cycle_of_20k_locations(spark):
    size = 20_000
    parents = {f"chain{n}": f"chain{n + 1}" for n in range(size)}
    parents |= {f"loop{n}": f"loop{(n + 1) % size}" for n in range(size)}
    placements = [
        (f"{kind}{n}", f"s{n % 100}") for kind in ("chain", "loop") for n in range(size)
    ]
    expected = [
        (f"chain{n - 1}", n, False, min(n, 100), 2 * n, n) for n in range(1, size + 1)
    ]
    expected += [(f"loop{n}", size, True, 100, 2 * size, size) for n in range(size)]
    locations_df = create_df(
        spark,
        LOCATIONS,
        (
            {"location": name, "parent_location": parent}
            for name, parent in parents.items()
        ),
    )
    gold_rows = (
        {"location": location, "sensor_id": sensor, "event_count": 2, "active_count": 1}
        for location, sensor in placements
    )
    totals_df = roll_up_hierarchy(locations_df, create_df(spark, GOLD, gold_rows))
    assert values(totals_df, *totals_df.columns) == sorted(expected)


def test_dashboard_lists_only_partitions_in_lookback_window(spark, tmp_path):
    silver = ParquetTable(
        spark, snapshot.SILVER.path(str(tmp_path)), snapshot.SILVER.layout
    )
    silver.append(
        create_df(
            spark, SILVER, (make_silver_row("a", at(days=day)) for day in range(5))
        )
    )
    trend_df = dashboards.trend_5min(spark, str(tmp_path), as_of=at(days=4))
    assert (values(trend_df, "window_start"), len(trend_df.inputFiles())) == (
        [at(days=3), at(days=4)],
        2,
    )


@pytest.mark.parametrize(
    "name",
    ["new_only_anti", "silver_projection", "ingest_run_ledger", "reading_provenance"],
)
def test_silver_join_pushes_down_time_range_filter(spark, snapshots, name):
    assert "LessThanOrEqual(timestamp," in get_physical_plan(
        ENTRY_POINTS[name](spark, snapshots["awkward"])
    )
