import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("paymart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a local scratch folder stands in for the
        # shared checkpoint folder a cluster would name.
        folder = tempfile.mkdtemp(prefix="paymart-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) \
        else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
