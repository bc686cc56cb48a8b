import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

# Force large-data query plans by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving time and a fractional-hour UTC offset."""
    # Suites that import this fixture reuse the active session, so its paths must stay the same.
    folder = tmp_path_factory.getbasetemp() / "spark"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .config("spark.checkpoint.dir", str(folder / "shared"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Apply `LARGE_DATA_SETTINGS` to the session for one test."""
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def large_spark(spark):
    """Provide a separate session configured with `LARGE_DATA_SETTINGS`."""
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def started_checks(spark):
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_checks):
    """Provide a concurrent runner for ``check(name)`` in tests parametrized by job name.

    A small job leaves most cores idle, so the first case submits the checks for all selected cases to a thread pool.
    """
    pool, futures = started_checks

    def run_check(check, name: str) -> None:
        if request.function not in futures:
            names = [
                case.callspec.params["name"]
                for case in request.session.items
                if case.obj is request.function
            ]
            futures[request.function] = {
                name: pool.submit(check, name) for name in names
            }
        futures[request.function][name].result()

    return run_check


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test with both small-data and large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
