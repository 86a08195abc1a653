import os

import pytest

from vitrine.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="vitrine-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
