import os
from pathlib import Path

import pytest

from loadbay.session import local_session
from tests.helpers import connect_duckdb, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on whose tables the plans are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def large_inputs(spark):
    """Disable auto-broadcast so all inputs are treated as large and skew handling is exercised."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small inputs", "large inputs"])
def any_input_size(request):
    if request.param == "large inputs":
        request.getfixturevalue("large_inputs")


@pytest.fixture
def new_york_session(spark):
    """Use a session time zone in which 2020-03-08 02:30 falls in a DST gap."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield
