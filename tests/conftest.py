import os

import pytest

from storeaudit.session import build_session


def data_dir(name: str) -> str:
    """A folder of the test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", "storeaudit-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    yield session
    session.stop()
