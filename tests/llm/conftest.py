import pytest
from pyspark.sql import SparkSession

from tests.fixtures import STRESS_SETTINGS


@pytest.fixture(scope="session")
def choppy(spark) -> SparkSession:
    """Return a stress-test session with seven-row Arrow batches, so that groups of rows span batch boundaries."""
    session = spark.newSession()
    for key, value in (
        STRESS_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ).items():
        session.conf.set(key, value)
    return session
