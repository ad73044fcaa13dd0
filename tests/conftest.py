import os

import pytest

from storeledger.plans.queries import KEEP_CONF
from storeledger.session import local_session


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, shuffle_partitions=4, app="storeledger-tests")
    # Many tests run reports over the same folder.
    s.conf.set(KEEP_CONF, "true")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")
