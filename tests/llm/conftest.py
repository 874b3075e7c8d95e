import pytest

from tests.support import FORCE_SKEW_HANDLING_CONF, settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run the test with both broadcast (small-table) and salted (large-table) join plans."""
    with settings(spark, FORCE_SKEW_HANDLING_CONF if request.param == "salted" else {}):
        yield


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")
