import os
import tempfile
import time

# Spark hands timestamps to Python in the process's local zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from wordtide.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wordtide-tests-")
    s = build_session("local[8]", 8, **{"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                         "spark.driver.memory": "8g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"
