import os

import pytest

from halfhourly.jobs.lake import Lake
from halfhourly.session import create_session, scoped_setting
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["UTC", "Europe/London", "America/St_Johns"])
def any_zone(request, spark):
    """Run a test in several session time zones."""
    with scoped_setting(spark, "spark.sql.session.timeZone", request.param):
        yield


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so small inputs are distributed like a large table."""
    with scoped_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture(params=["one block", "many blocks"])
def any_size(request):
    """Run a test with and without AQE partition coalescing to simulate small and large tables."""
    if request.param == "many blocks":
        request.getfixturevalue("many_blocks")
