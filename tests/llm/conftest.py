"""Spark settings for the corpus operator tests."""

import pytest

from liftledger.session import session_setting


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, as task overhead dominates multi-stage jobs on small inputs."""
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield
