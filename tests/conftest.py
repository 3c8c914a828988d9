import os
import tempfile

import pytest

from tidemark.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale (``sf0.001``, ``sf0.01``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="tidemark-tests-")
    s = build_session(
        "tidemark-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{shared}/shared", "spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
