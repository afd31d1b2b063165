"""Shared test fixtures."""

import os

import pytest

from liftledger import scaling
from liftledger.operators import bloom, ordering
from liftledger.session import build_session, session_setting
from liftledger.sources.store import Store
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many small queries, which the optimizing JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("liftledger-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def always_filtering(monkeypatch):
    """Enable runtime Bloom filters regardless of input size."""
    monkeypatch.setattr(bloom, "WORTH_FILTERING_BYTES", 0)


@pytest.fixture
def as_if_huge(spark, monkeypatch, always_filtering):
    """Lower the size thresholds so that a few hundred rows exercise the large-input code paths."""
    monkeypatch.setattr(ordering, "SLICE_ROWS", 7)
    monkeypatch.setattr(scaling, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(scaling, "BROADCAST_ROWS", 0)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield
