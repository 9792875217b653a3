"""Fixtures for Spark sessions, test data and running small Spark jobs concurrently."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.feeds import generate_edge_case_tables, write_tables
from tickloom.operators.groups import MAX_BROADCAST_ROWS_SETTING, MAX_GROUP_ROWS_SETTING
from tickloom.session import build_session

# Thresholds low enough for small test inputs to exercise the code paths for very large groups.
SMALL_TASK_SETTINGS = {MAX_GROUP_ROWS_SETTING: "100", MAX_BROADCAST_ROWS_SETTING: "3"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


def with_settings(spark, settings):
    """Return an isolated session with the given settings applied."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["roomy tasks", "tiny tasks"])
def any_spark(request, spark):
    """Run a test with the default thresholds and with ones that force group splitting."""
    return with_settings(
        spark, SMALL_TASK_SETTINGS if request.param == "tiny tasks" else {}
    )


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_feed(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_feed(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_sample", "awkward_feed"])
def any_feed(request):
    """Run a test on both the sample tables and the edge-case feed."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def _running_checks(spark):
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def overlapped(request, spark, _running_checks):
    """Run ``check(session, **params)`` for all cases of a test concurrently; await the current one.

    Small Spark jobs spend most of their time in planning and scheduling, so they parallelize well.
    """
    pool, futures = _running_checks

    def run_concurrently(check):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(
                    check, spark.newSession(), **case.callspec.params
                )
        futures[request.node].result()

    return run_concurrently
