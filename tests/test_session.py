"""Tests for scoped session settings, concurrent jobs and the shared directory."""

from types import SimpleNamespace

import pytest

from liftledger.session import (
    new_run_folder,
    session_setting,
    get_shared_folder,
    run_concurrently,
)

CONF_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def make_fake_session(master: str, conf: dict):
    """Build a fake SparkSession, since tests cannot start a real one on a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_setting_is_restored_when_last_context_exits(spark):
    first = session_setting(spark, CONF_KEY, "5")
    second = session_setting(spark, CONF_KEY, "5")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(CONF_KEY) == "5"
    assert spark.conf.get(CONF_KEY, None) is None


def test_all_jobs_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]


def test_runs_get_unique_directories_under_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first, second = (new_run_folder(cluster_session, "store") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/liftledger/store-")


def test_only_local_session_falls_back_to_temp_directory():
    local_session = make_fake_session("local[2]", {})
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
