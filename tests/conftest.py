import os

import pytest

from velocast.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("velocast-tests", cores=8, partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"
