"""Spark settings for the corpus tests."""

import pytest

from changequay.execution import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Use three partitions. The operators run many short jobs, and three is enough to exercise their shuffles."""
    with session_settings(
        spark,
        {
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        yield
