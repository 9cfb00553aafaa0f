"""End-to-end CLI tests, from ingesting a topic directory to querying a dashboard."""

import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugehouse import cli
from gaugehouse.cli.watchers import STREAMING_JOBS
from gaugehouse.schemas import CALIBRATIONS, LOCATIONS, MESSAGE
from gaugehouse.sources.files import Folder
from gaugehouse.sources.lease import exclusive
from tests.support import (
    ENTRY_POINTS,
    create_arrow_table,
    at,
    list_data_files,
    make_event,
    make_message,
)

LAYER_ARGS = "--bronze {work}/bronze --bronze-format json --silver {work}/silver --letters {work}/letters"
# Expected output row count of each streaming job for the test deployment below.
EXPECTED_WATCH_ROW_COUNTS = {
    "quarantine": 1,
    "clean-readings": 3,
    "heavy-senders": 1,
    "final-metrics": 2,
    "latest-state": 3,
    "sliding-metrics": 15,
    "sessions": 4,
    "downtime": 0,
    "limits": 4,
    "malfunctions": 0,
    "latency": 4,
}


def prepare(work_dir: Path) -> Path:
    """Write a small topic and two lookup tables to ``work_dir`` and return the directory."""
    events = [
        make_event("a"),
        make_event("a"),
        make_event("a", at(minutes=-90), status="offline"),
        make_event("b", pressure=750.0),
        make_event("c", pressure=100.0),
        make_event("d", at(minutes=-30), co2_ppm=400.0),
    ]
    messages = [
        make_message(offset, body, msg_key=b"a")
        for offset, body in enumerate([*events, None])
    ]
    calibration = {
        "calibration_id": 1,
        "sensor_id": "c",
        "metric": "pressure",
        "valid_from": at(),
        "gain": 10.0,
    }
    files = {
        "topic/0.parquet": create_arrow_table(MESSAGE, messages),
        "calibrations/0.parquet": create_arrow_table(CALIBRATIONS, [calibration]),
        "lake/sensor_locations.parquet": create_arrow_table(
            LOCATIONS, [{"location": "hall", "high_limit": 5.0}]
        ),
    }
    for path, table in files.items():
        (work_dir / path).parent.mkdir()
        pq.write_table(table, work_dir / path)
    return work_dir


def run_cli(work_dir: Path, command: str) -> None:
    cli.main(shlex.split(command.format(work=work_dir)))


def column(directory: Path, name: str) -> list:
    parts = (pq.ParquetFile(file).read()[name] for file in list_data_files(directory))
    return sorted(value for part in parts for value in part.to_pylist())


@pytest.fixture(scope="module", autouse=True)
def use_the_test_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", spark.newSession)
        yield


@pytest.fixture(scope="module")
def deployed(tmp_path_factory, use_the_test_session) -> Path:
    work_dir = prepare(tmp_path_factory.mktemp("deployed"))
    run_cli(
        work_dir,
        "run --source {work}/topic --root {work}/lake --limit pressure=700:1100",
    )
    return work_dir


@pytest.fixture(scope="module")
def watched(side_by_side, deployed):
    command = "watch --name NAME --source {work}/topic --root {work}/lake --out {work}/NAME/out"
    command += " --checkpoint {work}/NAME/checkpoint"

    def watch_and_show(_, name: str) -> None:
        run_cli(deployed, command.replace("NAME", name))
        run_cli(
            deployed,
            f"show --name {name} --watched {{work}}/{name}/out --out {{work}}/{name}/shown",
        )

    return side_by_side(watch_and_show)


def test_deployment_serves_dashboards_reports_and_sql(deployed, capsys):
    gold_args = "--gold {work}/lake/sensor_metrics_1min.parquet"
    run_cli(
        deployed,
        f"dashboard --name health {gold_args} --as-of 2025-10-30T00:01 --out {{work}}/health",
    )
    assert column(deployed / "health", "sensor_id") == ["a", "b", "d"]
    run_cli(deployed, "report --name offset_gap_ranges --data-dir {work}/lake")
    assert "gap_first" in capsys.readouterr().out
    statement = "SELECT count(*) AS letters FROM dead_letters"
    run_cli(
        deployed,
        f"sql --data-dir {{work}}/lake --statement '{statement}' --out {{work}}/counted",
    )
    assert column(deployed / "counted", "letters") == [2]


@pytest.mark.parametrize("case", STREAMING_JOBS)
def test_streaming_job_commits_and_outputs_expected_row_count(case, watched, deployed):
    watched[case].result()
    assert (deployed / case / "checkpoint/commits/0").exists()
    assert (
        pq.read_table(deployed / case / "shown").num_rows
        == EXPECTED_WATCH_ROW_COUNTS[case]
    )


def test_streaming_job_processes_backlog_in_bounded_batches(deployed):
    command = "watch --name limits --root {work}/lake --out {work}/stepwise --checkpoint {work}/steps"
    run_cli(deployed, f"{command} --batch-files 1")
    assert (deployed / "steps/commits/1").exists()
    assert (
        len(column(deployed / "stepwise", "side"))
        == EXPECTED_WATCH_ROW_COUNTS["limits"]
    )


@pytest.mark.parametrize(
    "line",
    [
        "watch --name final-metrics --root {work}/lake --out {work}/capped --checkpoint {work}/capped",
        "run --source {work}/topic --root {work}/capped",
        f"clean {LAYER_ARGS} --checkpoint {{work}}/capped",
        f"replay {LAYER_ARGS} --since 2025-10-30",
    ],
    ids=lambda line: line.split()[0],
)
def test_rejects_batch_limit_that_would_change_results(deployed, line):
    with pytest.raises(SystemExit):
        run_cli(deployed, f"{line} --batch-files 1")
    assert not (deployed / "capped").exists()


def test_catalog_tables_support_new_measure_and_reports(tmp_path):
    work_dir = prepare(tmp_path)
    layer_args = (
        "--bronze-table table:cli_raw --silver table:cli_clean --gold table:cli_gold"
    )
    measure_args = "--measure co2_ppm --limit co2_ppm=0:1200 --metric co2_ppm=count,avg"
    run_cli(
        work_dir,
        f"run --source {{work}}/topic --root {{work}}/lake {layer_args} {measure_args}",
    )
    sql_args = "--statement 'SELECT co2_ppm_count AS n FROM sensor_metrics_1min' --out {work}/counted"
    run_cli(
        work_dir,
        f"sql --data-dir {{work}}/lake --table sensor_metrics_1min=table:cli_gold {sql_args}",
    )
    assert column(work_dir / "counted", "n") == [0, 0, 1]
    command = "report --name trend_5min --data-dir {work}/lake --table sensor_clean=table:cli_clean"
    run_cli(
        work_dir, f"{command} --argument as_of=2025-10-30T23:00 --out {{work}}/trend"
    )
    assert column(work_dir / "trend", "window_start") == [at(minutes=-30), at()]


def test_report_accepts_only_valid_arguments(deployed):
    command = "report --name bronze_as_of --data-dir {work}/lake --argument"
    run_cli(deployed, f"{command} moment=2999-01-01 --out {{work}}/as_of")
    assert (
        column(deployed / "as_of", "rows_then")
        == column(deployed / "as_of", "rows_now")
        == [1, 1, 1, 4]
    )
    for invalid_arg, expected_error in [
        ("cutoff=2999-01-01", "takes moment"),
        ("moment=soon", "moment: Invalid"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            run_cli(deployed, f"{command} {invalid_arg}")


def test_stage_repair_and_maintenance_commands_run_individually(tmp_path):
    work_dir = prepare(tmp_path)
    bronze_args = "--bronze {work}/bronze --bronze-format json --measure co2_ppm"
    run_cli(
        work_dir,
        f"ingest --source {{work}}/topic {bronze_args} --checkpoint {{work}}/ingested",
    )
    run_cli(
        work_dir, f"clean {LAYER_ARGS} --measure co2_ppm --checkpoint {{work}}/cleaned"
    )
    assert column(work_dir / "silver", "sensor_id") == ["a", "a", "d"]
    replay_args = "--since 2025-10-30 --limit pressure=700:1100 --gold {work}/redone"
    run_cli(work_dir, f"replay {LAYER_ARGS} --measure co2_ppm {replay_args}")
    assert column(work_dir / "redone", "sensor_id") == ["a", "b"]
    backfill_args = "--calibrations {work}/calibrations --out {work}/failing"
    run_cli(
        work_dir,
        f"backfill --letters {{work}}/letters --silver {{work}}/silver {backfill_args}",
    )
    assert column(work_dir / "silver", "sensor_id") == ["a", "a", "b", "c", "d"]
    run_cli(
        work_dir,
        "aggregate --silver {work}/silver --gold {work}/gold --window 7200 --bookmark {work}/seen",
    )
    assert column(work_dir / "gold", "event_count") == [1] * 5
    run_cli(
        work_dir,
        "retain --silver {work}/silver --archive {work}/archive --before 2025-10-30",
    )
    assert column(work_dir / "archive", "sensor_id") == ["a", "d"]
    for subcommand in ("compact", "export"):
        run_cli(work_dir, f"{subcommand} {bronze_args} --out {{work}}/{subcommand}")
        assert column(work_dir / subcommand, "_kafka_offset") == list(range(7))


def test_command_exits_when_another_run_holds_the_lease(spark, tmp_path):
    with exclusive(Folder(spark, str(tmp_path))), pytest.raises(
        SystemExit, match="another run"
    ):
        run_cli(
            tmp_path,
            "--lease {work} aggregate --silver {work}/silver --gold {work}/gold",
        )


def test_list_prints_all_jobs_and_reports(tmp_path, capsys):
    run_cli(tmp_path, "list")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(ENTRY_POINTS)
