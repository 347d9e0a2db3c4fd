import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session(ckpt):
    from cartwise.session import build_session

    return build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": ckpt})


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="cartwise-test-")
    yield _session(ckpt)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
