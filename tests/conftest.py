"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tendermill.plans import get_all_plans
from tendermill.session import build_session
from tests.awkward import make_edge_case_tables
from tests.comparing import collect_rows
from tests.made_up import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Keep even tiny tables in multiple partitions, as large tables would be.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Avoid preallocating disk space for the many small state stores.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[6]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def stored_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of stored tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def _uses_outcomes_fixture(item: pytest.Item) -> bool:
    return "outcomes" in item.fixturenames


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that use `outcomes` last, so the background plans have time to finish."""
    items.sort(key=_uses_outcomes_fixture)


@pytest.fixture(scope="session", autouse=True)
def start_plans_early(request) -> None:
    if any(map(_uses_outcomes_fixture, request.session.items)):
        request.getfixturevalue("outcomes")


@pytest.fixture(scope="session")
def outcomes(request, spark) -> Iterator[dict]:
    """Yield a future of (schema, rows) for each selected plan, keyed by plan name and data directory fixture.

    One small plan leaves most cores idle, so several run concurrently with the other tests, in a session
    with isolated settings.
    """
    session = spark.newSession()
    plans = get_all_plans()

    def run_plan(name: str, data_dir: str) -> tuple:
        result_df = plans[name](session, data_dir)
        return result_df.schema, collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if _uses_outcomes_fixture(item)
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (name, dir_fixture): pool.submit(
            run_plan, name, request.getfixturevalue(dir_fixture)
        )
        for name, dir_fixture in dict.fromkeys(
            (case["name"], case["folder"]) for case in cases
        )
        if dir_fixture != "stored_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)
