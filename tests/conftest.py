"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from clickloom.operators import skew
from clickloom.session import build_session
from clickloom.storage.folders import Folder
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[4]",
        "spark.default.parallelism": 2,
        "spark.driver.memory": "4g",
        # The suite runs many short jobs, which are fastest with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": 2,
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": False,
        "spark.sql.ui.explainMode": "simple",
        # Use a half-hour offset with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("clickloom-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def failing_commits(monkeypatch):
    """Return a context manager that injects and expects a storage failure at commit time, after rows are written."""

    def raise_storage_error(*_):
        raise OSError("storage went away")

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="storage went away"
        ):
            patch.setattr(Folder, "create_text", raise_storage_error)
            yield

    return inject_commit_failure


@pytest.fixture
def salt_early(monkeypatch):
    """Lower the hot-key threshold so that small inputs exercise the salting code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)


def _tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
