import os
from pathlib import Path

import pytest

from millrace.session import build_session, session_settings
from millrace.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession with a large UTC offset, as results must not depend on the time zone."""
    session = build_session(
        {
            # Retry failed tasks once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Limit SQL execution history so that long test runs do not exhaust the heap.
            "spark.sql.ui.retainedExecutions": "10",
            # The same plans run on several exports, so keep their generated code cached.
            "spark.sql.codegen.cache.maxEntries": "4000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def export_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty exports."""
    return request.getfixturevalue(f"{request.param}_export")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to test large-data plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
