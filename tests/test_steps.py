"""Test cleanup of the intermediate tables materialized during a run."""

import pytest

from liftledger.scaling import recorded_steps, releasing_steps, written_copy
from liftledger.session import run_concurrently
from liftledger.sources.files import exists


def stored(frame):
    return exists(frame.sparkSession, frame.inputFiles()[0])


def test_context_releases_only_its_own_steps_even_on_failure(spark):
    existing_df = written_copy(spark.range(3))
    with releasing_steps():
        outer_df = written_copy(existing_df)
        with pytest.raises(ZeroDivisionError), releasing_steps():
            inner_dfs = run_concurrently(
                spark, lambda num_rows: written_copy(spark.range(num_rows)), [1, 2]
            )
            raise ZeroDivisionError
        assert not any(map(stored, inner_dfs.values())) and outer_df.count() == 3
    assert not stored(outer_df) and existing_df.count() == 3


def test_release_can_retain_the_latest_steps(spark):
    with recorded_steps() as steps:
        intermediate_df = written_copy(spark.range(3))
        result_df = written_copy(intermediate_df.filter("id > 0"))
        steps.release(keep=1)
    assert not stored(intermediate_df) and result_df.count() == 2
