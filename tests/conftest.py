import os

import pytest

from footfall.session import build_session, temporary_settings
from tests.support.awkward import build_edge_case_rows
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a time zone far from UTC, to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones do."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    """Return the folder of each test dataset: typical traffic, edge cases only, and empty tables."""
    return request.getfixturevalue(f"{request.param}_tables")
