import os
import tempfile

import pytest

from telcoscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("telcoscope-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        root = tempfile.mkdtemp(prefix="telcoscope-tests-")
        session.sparkContext.setCheckpointDir(root)
        session.conf.set("spark.checkpoint.dir", root)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="telcoscope-test-")
