import pytest

from playledger.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def generated(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session that forces large-input code paths: no broadcasts, small Arrow batches."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
