import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
# Spark's Python workers import the library from here
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

from gridscout.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    s = build_session("gridscout-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        # tests run in local mode: a folder of their own stands in for the shared one
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridscout-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
