import os

import pytest

from marketlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="marketlake-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sample lakes sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def lake(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(data_root):
    return os.path.join(data_root, "odd")
