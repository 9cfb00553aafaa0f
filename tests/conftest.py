import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gaugehouse.session import build_session
from tests import awkward
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with a half-hour offset and DST exposes results that depend on the session time zone.
    session = build_session(
        "gaugehouse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # The JVM's optimizing JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


class Snapshots(dict):
    """Snapshot directories by name. The sample data path is resolved lazily, when a test requests it."""

    def __missing__(self, name: str) -> str:
        if name != "sample":
            raise KeyError(name)
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, edge-case and empty snapshots."""
    return Snapshots(
        awkward=write_snapshot(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=7)
        ),
        empty=write_snapshot(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def sample(snapshots) -> str:
    return snapshots["sample"]


@pytest.fixture(scope="module")
def side_by_side(request, spark):
    """Yield a function that runs the module's selected cases concurrently.

    It submits ``run_case(session, case)`` for each ``case`` and returns the futures keyed by case.
    Small jobs are dominated by single-threaded query planning, so concurrency saves minutes.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = dict.fromkeys(
        item.callspec.params["case"]
        for item in module_items
        if "case" in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield lambda run_case: {
        case: pool.submit(run_case, spark.newSession(), case) for case in cases
    }
    pool.shutdown(cancel_futures=True)
