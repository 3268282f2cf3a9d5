"""Shared fixtures for the Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoalmark.lake import Lake
from shoalmark.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def run_ahead(request, spark):
    """Run the Spark jobs of a module's selected tests concurrently, since one small query leaves most cores idle.

    ``make_job`` takes a test's parameters and returns a callable that accepts a Spark session. The yielded function
    returns a mapping from each test to its future.
    """

    def submit_jobs(make_job):
        futures = {}
        for test in (
            item for item in request.session.items if item.module is request.module
        ):
            # These queries overwrite the same catalog table, so they must run serially.
            writes_catalog = test.callspec.params["query"].__name__.startswith(
                ("weekly_", "warehouse_load", "lasting_")
            )
            futures[test] = (serial_pool if writes_catalog else parallel_pool).submit(
                make_job(**test.callspec.params), spark.newSession()
            )
        return futures

    with ThreadPoolExecutor(5) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield submit_jobs
        for pool in (parallel_pool, serial_pool):
            pool.shutdown(cancel_futures=True)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, so query plans match those for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
