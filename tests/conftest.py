import os
from pathlib import Path

import pytest

from quartermill.operators import balancing, skew
from quartermill.session import session_settings
from tests.support.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def crowded(spark, monkeypatch):
    """Treat all but the smallest groups as skewed, and disable AQE partition coalescing."""
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 2)
    monkeypatch.setattr(balancing, "MAX_LOCAL_CELLS", 12)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
