"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.operators import skew
from skyledger.runtime import build_session
from tests.odd_rows import write_with_edge_cases

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session whose time zone has DST and a half-hour offset, to catch time-zone-dependent results.

    Failed tasks are retried, as they would be on a cluster.
    """
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(root / "scratch"),
        "spark.sql.warehouse.dir": str(root / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Short jobs finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("skyledger tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of datasets large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest datasets, each extended with handwritten edge-case rows."""
    output_dir = str(tmp_path_factory.mktemp("datasets"))
    write_with_edge_cases(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), output_dir
    )
    return output_dir


@pytest.fixture
def tiny_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the thresholds so that small inputs exercise the hot-key and non-broadcast code paths."""
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 20)
    monkeypatch.setattr(skew, "MAX_SHARE_OF_TASK", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
