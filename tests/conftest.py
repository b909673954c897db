import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from panewise.operators.skew import HOT_KEY_ROWS_SETTING
from panewise.session import build_session, session_settings, shared_folder
from panewise.sources.literals import literal_collection
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "panewise-tests",
        "local[6]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "2",
            # A large, fractional-hour UTC offset exposes time zone dependencies.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Small Arrow batches force every Python helper to maintain state across batches.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            # The remaining settings only speed up the suite's hundreds of tiny queries.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
                "-Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths: disable auto-broadcast and treat keys with four rows as hot."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "4"}
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def outcomes() -> dict[pytest.Item, Future]:
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run ``check(name)`` concurrently for the cases of a test parametrized by ``name``.

    A job on tiny tables leaves most cores idle, so the first case runs the checks for all selected
    cases that differ from it only in ``name``. Each case then reports its own result.
    """

    def get_group_key(item: pytest.Item) -> tuple:
        return item.function, {**item.callspec.params, "name": None}

    def run_check(check: Callable[[str], None]) -> None:
        if request.node not in outcomes:
            with ThreadPoolExecutor(5) as pool:
                for item in request.session.items:
                    if hasattr(item, "callspec") and get_group_key(
                        item
                    ) == get_group_key(request.node):
                        outcomes[item] = pool.submit(
                            check, item.callspec.params["name"]
                        )
        outcomes[request.node].result()

    return run_check


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory, called as ``frame(rows, schema)``."""
    return partial(literal_collection, spark)


@pytest.fixture
def work_left(spark):
    """Return a function that lists the name prefixes of the test's remaining work folders."""
    shared_dir = Path(shared_folder(spark))
    existing = set(shared_dir.iterdir())
    return lambda: sorted(
        path.name.rpartition("-")[0] for path in set(shared_dir.iterdir()) - existing
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
