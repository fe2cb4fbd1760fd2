"""Shared fixtures for the Spark session and the sample tables."""

import os

import duckdb
import pytest

from kerbwatch.session import (
    LOCAL_DISK_SETTINGS,
    build_session,
    disable_local_checksums,
)
from kerbwatch.sources.schemas import INPUTS

pytest.register_assert_rewrite("tests.support", "tests.vectors")

# The tests run thousands of tiny tasks, for which the optimising JIT compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=256m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a half-hour offset and DST to check that no result depends on it.
    session = build_session(
        "local[*]",
        {
            **LOCAL_DISK_SETTINGS,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    disable_local_checksums(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{os.environ.get('TEST_TABLES', 'sf0.01')}"


@pytest.fixture(scope="session")
def sql(data_dir):
    """Run a DuckDB statement over the sample tables and return its rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).to_arrow_table().to_pylist()


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)
