from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from clerkwork.llm.frames import MAX_BROADCAST_SETTING


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with size-based broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_SETTING, "-1")
    return session
