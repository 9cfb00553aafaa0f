"""Check the schema and rows of each job and report against its reference SQL, where available."""

import pytest

from gaugehouse import crosscheck
from tests.support import ENTRY_POINTS, RunCase, assert_same_rows, format_schema, query

ENTRY_POINTS_WITH_SQL = [
    name for name in ENTRY_POINTS if crosscheck.has_sql_statement(name)
]
# Entry points whose query plan depends on the time slice length or the group size and broadcast thresholds.
TUNABLE_ENTRY_POINTS = [
    "calibrated_readings",
    "daily_climate_report",
    "dead_letter_calibration_backfill",
    "gold_incremental_refresh",
    "ingest_lag_report",
    "last_good_before_reject",
    "level_shift_alarms",
    "location_outages",
    "peer_deviation",
    "reliability_by_model",
    "rolling_zscore_anomalies",
    "sensor_clock_check",
    "sensor_location_history",
    "silver_process",
    "smoothed_trend",
    "status_episodes",
    "stuck_sensor_runs",
    "temperature_excursions",
    "time_weighted_hourly",
    "watermark_loss_estimate",
]
CROSSCHECK_CASES = [
    *(
        RunCase(name, snapshot)
        for name in ENTRY_POINTS_WITH_SQL
        for snapshot in ("sample", "awkward", "empty")
    ),
    *(RunCase(name, "awkward", as_if_huge=True) for name in TUNABLE_ENTRY_POINTS),
]
CASES_WITHOUT_SQL = [
    RunCase(name, "empty")
    for name in ENTRY_POINTS
    if name not in (*ENTRY_POINTS_WITH_SQL, "approx_active_sensors")
]


@pytest.fixture(scope="module")
def results(side_by_side, snapshots):
    return side_by_side(lambda session, case: case.result(session, snapshots))


@pytest.mark.parametrize("case", CROSSCHECK_CASES, ids=str)
def test_result_matches_reference_sql(case, results, snapshots):
    actual = results[case].result()
    expected = query(snapshots[case.snapshot], crosscheck.statement(case.name))
    assert format_schema(actual) == format_schema(expected)
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or case.snapshot == "empty"


@pytest.mark.parametrize("case", CASES_WITHOUT_SQL, ids=str)
def test_empty_input_returns_no_rows(case, results):
    assert results[case].result().num_rows == 0
