import os
from pathlib import Path

import pytest

from tests.odd_shop import write_edge_case_shop
from tests.support import FORCE_SKEW_HANDLING_CONF, settings, write_shop
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillroll-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("odd-shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty-shop"))


@pytest.fixture
def everything_hot(spark):
    """Force small tables to use the query plans intended for large, skewed tables."""
    with settings(spark, FORCE_SKEW_HANDLING_CONF):
        yield


@pytest.fixture(params=["plain", "hot"])
def either_path(request):
    if request.param == "hot":
        request.getfixturevalue("everything_hot")
