"""Shared Spark session and feed archive fixtures."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from haulhouse.session import configure_session
from tests.archives import generate_edge_case_rows, write_archive

# Spark returns timestamps to Python in the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        help="compare the queries with their SQL on this feed archive instead",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sample archives ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(request, data_dir, tmp_path_factory) -> str:
    """The smallest sample archive with edge-case rows added, unless overridden by ``--archive``."""
    archive_override = request.config.getoption("--archive", None)
    return archive_override or write_archive(
        tmp_path_factory.mktemp("archive"),
        generate_edge_case_rows(),
        base=data_dir / "sf0.001",
    )
