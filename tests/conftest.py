import os
import tempfile

import pytest

from feedlink.session import get_session


def data_dir(sf: str) -> str:
    """Folder of the tables at one scale factor, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[*]", app_name="feedlink-tests", shuffle_partitions=8,
                    extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="feedlink-tests-")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")
