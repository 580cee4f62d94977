"""Shared Spark session and dataset fixtures.

A test on a few rows leaves most cores idle. Tests that need only a session, the datasets and a
temporary directory therefore run first and concurrently, each in its own session.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from railclock.session import apply_defaults, build_session
from tests.networks import make_dirty_network, make_extreme_network, make_small_network

DATA_SETS = {"sample", "awkward", "extreme", "silent"}
MAX_CONCURRENT_TESTS = 5


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: not _can_run_concurrently(item))
    for item in filter(_can_run_concurrently, items):
        item.fixturenames.append("side_by_side")


def pytest_pyfunc_call(pyfuncitem):
    """Wait for a concurrent test's result, and let pytest run all other tests normally."""
    if not _can_run_concurrently(pyfuncitem):
        return None
    pyfuncitem.funcargs["side_by_side"][pyfuncitem].result()
    return True


@pytest.fixture(scope="session")
def side_by_side(request, spark, tmp_path_factory):
    """Submit the selected concurrent tests to a thread pool and yield their futures by item."""

    def resolve_fixture(name: str):
        if name in DATA_SETS:
            return request.getfixturevalue(name)
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        session = spark.newSession()
        apply_defaults(session)
        return session

    pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS)
    futures = {}
    for item in filter(_can_run_concurrently, request.session.items):
        fixtures = {name: resolve_fixture(name) for name in _get_fixture_names(item)}
        futures[item] = pool.submit(item.function, **_get_parameters(item), **fixtures)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark():
    """A Spark session with a half-hour UTC offset. No result may depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the synthetic subway dataset at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small source directory with many key collisions, nulls and malformed values."""
    return make_dirty_network(seed=7).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def extreme(tmp_path_factory) -> str:
    """A source directory with dates, times and epochs at the boundary values of their types."""
    return make_extreme_network().write(tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def silent(tmp_path_factory) -> str:
    """A source directory with a timetable, but no realtime data and no deliveries."""
    return make_small_network().write(tmp_path_factory.mktemp("silent"))


def _can_run_concurrently(item: pytest.Function) -> bool:
    is_in_tests_dir = item.path.is_relative_to(Path(__file__).parent)
    return is_in_tests_dir and _get_fixture_names(item) - DATA_SETS - {"tmp_path"} == {
        "spark"
    }


def _get_fixture_names(item: pytest.Function) -> set[str]:
    return (
        inspect.signature(item.function).parameters.keys()
        - _get_parameters(item).keys()
    )


def _get_parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}
