import pytest

from quartermill.session import session_settings


@pytest.fixture
def many_tasks(spark):
    """Force multiple shuffle partitions even for tiny inputs, so that groups span partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, settings):
        yield
