import os
import tempfile

import pytest

from estatelab.session import OUTPUT_DIR_KEY, build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="estatelab-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.conf.set(OUTPUT_DIR_KEY, tempfile.mkdtemp(prefix="estatelab-test-out-"))
    yield session


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="estatelab-test-")
