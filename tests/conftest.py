import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from oncosieve.session import ADAPTIVE_SETTINGS


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("oncosieve-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="oncosieve-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row copy of the tables")
    return path


@pytest.fixture()
def workdir(spark):
    """A fresh folder below the session's shared folder for one test."""
    from oncosieve.session import scratch_path
    return scratch_path(spark, "test")
