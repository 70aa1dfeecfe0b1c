import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyport.operators.skew import GROUP_LIMIT_SETTING
from tallyport.session import build_session
from tallyport.storage.store import Store
from tests.support.tables import write_perturbed_tables

# These settings reduce compilation and scheduling overhead, which dominates on tiny inputs.
TEST_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m"
TEST_SESSION_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **TEST_SESSION_SETTINGS,
            "spark.driver.extraJavaOptions": f"{TEST_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            # Fail on implicit cross joins.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough(sample, tmp_path_factory) -> str:
    """Write a shuffled copy of the sample with extra nulls, duplicate rows and duplicate keys."""
    return write_perturbed_tables(sample, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_group_size(request, settings):
    """Run a test with the default group size limit and with one that forces skew handling."""
    if request.param == "sliced groups":
        settings(GROUP_LIMIT_SETTING, 3)


@pytest.fixture(scope="session", autouse=True)
def started_early(request, spark, tmp_path_factory):
    """Run ``side_by_side`` tests in a thread pool, since small Spark jobs mostly wait.

    Each test gets its own Spark session and temporary directory. Any other fixtures it uses must
    be session-scoped.
    """

    def build_test_kwargs(item: pytest.Function) -> dict:
        session = spark.newSession()
        temp_dir = tmp_path_factory.mktemp("test")
        overrides = {
            "spark": session,
            "settings": session.conf.set,
            "tmp_path": temp_dir,
            "store": Store(session, str(temp_dir / "store")),
            **(item.callspec.params if hasattr(item, "callspec") else {}),
        }
        param_names = inspect.signature(item.function).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in param_names
        }

    # PySpark initializes foreachBatch support on first use. Trigger it here to avoid a thread race.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    concurrent_tests = [
        item
        for item in request.session.items
        if item.get_closest_marker("side_by_side")
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item: pool.submit(item.function, **build_test_kwargs(item))
        for item in concurrent_tests
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("side_by_side") is not None)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for a test already submitted to the thread pool and propagate any exception."""
    if future := pyfuncitem.funcargs["started_early"].get(pyfuncitem):
        future.result()
        return True
    return None
