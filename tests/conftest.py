import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="starledger-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request, data_dir):
    """The regular copy at sf0.01 and the small copy with NULLs, repeats and repeated keys."""
    return os.path.join(data_dir, request.param)
