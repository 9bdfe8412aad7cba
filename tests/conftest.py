import tempfile

import pytest
from pyspark.sql import SparkSession

from tests import support


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="attrition-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("attrition-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return support.dataset("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return support.dataset("odd")
