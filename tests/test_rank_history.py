"""Tests that the stored Mann-Whitney history updates incrementally and matches a full recompute."""

from random import Random

import pytest

from liftledger.operators import rank_gains
from liftledger.operators.metrics import select_metric
from liftledger.operators.significance import mann_whitney_over_time
from liftledger.plans.rank_history import RankHistory
from tests.builders import (
    Stopped,
    day,
    snapshot_mtimes,
    report_row,
    stopping_at_commit,
    table,
)
from tests.comparing import assert_rows_equal


def cohort(experiment, day_number, arms=(1, 2, 3), size=12):
    """Build a cohort's rows. Only experiment 1 has ties, so the others start with exact tests."""
    rng = Random(f"{experiment} {day_number} {arms}")
    tied_values = [0.0, 0.0, -0.0, 0.99, -1.5] if experiment == 1 else []
    return [
        report_row(
            arm,
            f"u{n}",
            rng.choice([*tied_values, rng.random()]),
            experiment=experiment,
            on=day_number,
        )
        for arm in arms
        for n in range(size)
    ]


INITIAL_ROWS = [
    *cohort(1, 1, (1, 2)),
    *cohort(1, 2),
    *cohort(2, 1, size=3),
    *cohort(3, 1),
]


@pytest.fixture
def update(spark, tmp_path):
    def update_and_verify(report_rows):
        metric_df = select_metric(table(spark, "report_rows", report_rows))
        history = RankHistory(spark, str(tmp_path))
        recomputed_from = history.update(metric_df)
        assert_rows_equal(history.read(), mann_whitney_over_time(metric_df))
        return recomputed_from

    return update_and_verify


def test_new_cohorts_append_results_without_sorting_history(
    update, tmp_path, monkeypatch
):
    assert update(INITIAL_ROWS) == dict.fromkeys([1, 2, 3], day(1))
    monkeypatch.setattr(rank_gains, "expanding_samples", None)
    rows = [
        *INITIAL_ROWS,
        *cohort(1, 4),
        *cohort(1, 5, (1,)),
        *cohort(1, 6, (3,)),
        *cohort(2, 2, size=2),
    ]
    with stopping_at_commit("_batches"), pytest.raises(Stopped):
        update(rows)
    assert update(rows) == {1: day(4), 2: day(2)}
    mtimes = snapshot_mtimes(tmp_path)
    assert update(rows) == {} and snapshot_mtimes(tmp_path) == mtimes


def test_recomputes_changed_cohorts_and_arms(update, monkeypatch):
    update([*INITIAL_ROWS, *cohort(1, 4)])
    monkeypatch.setattr(rank_gains, "PROBE_VALUES", 5)
    corrected = [row for row in INITIAL_ROWS if row["experiment_number"] != 3]
    corrected[30] = corrected[30] | {"total_iap_revenue": 4.99}
    new_baseline = cohort(2, 2, (0,), size=4)
    assert update([*corrected, *cohort(1, 4), *new_baseline]) == {
        1: day(2),
        2: day(1),
        3: day(1),
    }
    assert update([*corrected, *new_baseline]) == {1: day(4)}
