import os
import tempfile

import pytest

from adpulse.session import build_session


def data_dir(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", 4, shared=tempfile.mkdtemp(prefix="run-"))


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
