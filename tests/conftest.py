import os

import pytest

from netledger.session import OUTPUT_DIR_CONF, local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("netledger-tests", cores=8, shuffle_partitions=8)
    session.conf.set(OUTPUT_DIR_CONF, str(tmp_path_factory.mktemp("out")))
    yield session
    session.stop()
