import os
import tempfile

import pytest

from tickforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickforge-test-")
    session = build_session("tickforge-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8",
                                  "spark.driver.memory": "8g",
                                  "spark.checkpoint.dir": os.path.join(scratch, "shared")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
