"""Fixtures shared by all tests."""

import pytest

from hitmill import workspace
from hitmill.session import build_session
from tests import odd_data
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        # The test data is too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    workspace.cleanup_workspace(session)


@pytest.fixture
def table(spark):
    """Return the qualified name of a log table that does not exist yet."""
    return f"{workspace.create_scratch_database(spark)}.processed_logs"


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory):
    return odd_data.write_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return odd_data.write_dataset(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dataset):
    return get_dataset_path("sf0.01") if request.param == "sample" else odd_dataset
