"""Shared fixtures for the local SparkSession and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from streetledger.operators import skew
from streetledger.runtime.session import build_session, configured
from streetledger.schemas import TABLES
from tests import awkward
from tests.builders import append_to_tables

# Many tiny jobs finish sooner without the JVM's optimising compiler and parallel GC.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="also run every job on empty tables, and on the paths meant for large input",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        extra_datasets = (
            ["empty", "large"]
            if metafunc.config.getoption("--exhaustive", False)
            else []
        )
        metafunc.parametrize(
            "data_dir", ["sample", "awkward", *extra_datasets], indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session with a large UTC offset to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    os.environ.setdefault("SPARK_SUBMIT_OPTS", _JVM_OPTIONS)
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Take the paths meant for large input: no broadcasts, written intermediates, salted keys."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 2)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to generated data at the smallest scale factor with over 20 districts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return awkward.write_all(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty version of every table and return the directory."""
    return append_to_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ())
    )


@pytest.fixture
def large_dir(awkward_dir, as_if_large) -> str:
    """Return the edge-case data directory with large-input code paths enabled."""
    return awkward_dir


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory for the current test parameter."""
    return request.getfixturevalue(f"{request.param}_dir")
