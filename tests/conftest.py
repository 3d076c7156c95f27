import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketlake.session import create_session, apply_conf_defaults
from marketlake.sinks.versioned import SideOutputs
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = create_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at all three scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def aside(spark: SparkSession, tmp_path: Path) -> SideOutputs:
    return SideOutputs(spark, tmp_path / "aside")


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so small test tables take the large-table code paths."""
    with apply_conf_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
