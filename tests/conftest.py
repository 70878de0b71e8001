import os
import tempfile

import pytest

from retailake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        app_name="retailake-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false",
              "spark.checkpoint.dir": scratch, "spark.driver.memory": "4g",
              "spark.sql.warehouse.dir": scratch + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(spark):
    from retailake.session import run_folder
    return run_folder(spark, "test")
