import os
import tempfile

import pytest

from pricelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
