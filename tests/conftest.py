import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from waypoint.session import build_session

    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return str(data_dir() / "odd")
