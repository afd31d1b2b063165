"""Tests that large-group code paths match the default results and query plans stay efficient."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from liftledger import scaling
from liftledger.operators import acquisitions
from liftledger.operators.ordering import (
    SLICE,
    with_row_number,
    with_running_total,
    sort_into_slices,
)
from liftledger.operators.quantiles import exact_quantiles
from liftledger.queries import (
    behaviour,
    behaviour_sql,
    enrollment,
    enrollment_sql,
    purchases,
    scorecards,
    scorecards_sql,
    series,
    series_sql,
)
from liftledger.queries.inputs import Inputs
from liftledger.sources.tables import local_frame
from tests.comparing import assert_matches_sql, assert_rows_equal

KEY_VALUE_SCHEMA = {"key": "string", "value": "double"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def samples() -> dict:
    rng = Random(3)
    tied_values = [0.0, 0.0, 4.99, -0.5]
    return {
        "skewed": [
            rng.choice([*tied_values, rng.lognormvariate(0, 3)]) for _ in range(400)
        ],
        "crowded": [1000 + rng.random() * 1e-6 for _ in range(101)],
        "single": [2.5],
        None: [-0.0, 0.0, 1e-300, 1e300],
    }


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_quantiles_match_numpy(spark, request, route):
    request.getfixturevalue(route)
    probabilities = {
        "low": 0,
        "p01": 0.01,
        "third": 0.3335,
        "median": 0.5,
        "p99": 0.99,
        "high": 1,
    }
    rows = [
        (key, value) for key, values in samples().items() for value in [*values, None]
    ]
    actual = exact_quantiles(
        local_frame(spark, rows, KEY_VALUE_SCHEMA), ["key"], probabilities
    )
    expected = [
        (key, *np.quantile(v, list(probabilities.values())))
        for key, v in samples().items()
    ]
    assert_rows_equal(actual, expected)


def test_skewed_group_is_sorted_in_bounded_slices(spark, as_if_huge):
    rows = [("hot", float(n)) for n in range(1, 200)] + [
        (None, 1.0),
        (None, 2.0),
        ("", 1.0),
    ]
    df = local_frame(spark, Random(0).sample(rows, len(rows)), KEY_VALUE_SCHEMA)
    slice_sizes = Counter(
        row[SLICE] for row in sort_into_slices(df, ["key", "value"]).collect()
    )
    assert max(slice_sizes.values()) <= 7
    assert_rows_equal(
        with_row_number(df, ["key"], ["value"]), [(k, v, int(v)) for k, v in rows]
    )
    group_totals = {"hot": 199 * 100.0, None: 3.0, "": 1.0}
    expected = [(key, v, v * (v + 1) / 2, group_totals[key]) for key, v in rows]
    assert_rows_equal(with_running_total(df, ["key"], ["value"], "value"), expected)


def test_salted_join_spreads_hot_keys_across_partitions(spark, as_if_huge):
    key = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id END AS key"
    skewed_df = spark.range(0, 600, numPartitions=12).selectExpr("id", key)
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS found")
    joined_df = scaling.salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partitions_per_key = Counter(
        key for key, _ in set(joined_df.select("key", spark_partition_id()).collect())
    )
    assert partitions_per_key[0] > 2 and partitions_per_key[None] > 2


def test_broadcasts_only_within_row_and_byte_limits(
    spark, as_if_huge, monkeypatch, plan_of
):
    def explain_join(num_rows: int, text_length: int):
        lookup_df = spark.range(num_rows).withColumn("text", lit("x" * text_length))
        return plan_of(
            spark.range(100).join(scaling.broadcast_if_small(lookup_df), "id")
        )

    monkeypatch.setattr(scaling, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" in explain_join(num_rows=10, text_length=1)
    assert "BroadcastHashJoin" not in explain_join(num_rows=11, text_length=1)
    assert "BroadcastHashJoin" not in explain_join(num_rows=2, text_length=600)


SLICED_REPORTS = {
    scorecards.scorecard_payers: scorecards_sql.SCORECARD_PAYERS,
    scorecards.cohort_rank_tests: scorecards_sql.COHORT_RANK_TESTS,
    series.welch_over_time_winsorized: series_sql.WELCH_OVER_TIME_WINSORIZED,
    series.mann_whitney_over_time: series_sql.MANN_WHITNEY_OVER_TIME,
    series.mann_whitney_over_time_winsorized: series_sql.MANN_WHITNEY_OVER_TIME_WINSORIZED,
    enrollment.acquisition_day_events: enrollment_sql.ACQUISITION_DAY_EVENTS,
    enrollment.assignment_audit: enrollment_sql.ASSIGNMENT_AUDIT,
    behaviour.progress_funnel_by_arm: behaviour_sql.PROGRESS_FUNNEL_BY_ARM,
    behaviour.rebalanced_arpu: behaviour_sql.REBALANCED_ARPU,
}


@pytest.mark.parametrize("report", SLICED_REPORTS)
def test_report_matches_sql_with_slicing_and_shuffle_joins(
    spark, as_if_huge, awkward_dir, report
):
    assert_matches_sql(report(spark, awkward_dir), SLICED_REPORTS[report], awkward_dir)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    listing_plan = plan_of(enrollment.new_user_listing(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(event_date" in listing_plan
        and "EqualTo(new_event_name" in listing_plan
    )
    assert "mobile_model_name" not in listing_plan and "Exchange" not in listing_plan
    dedup_plan = plan_of(purchases.dedup_purchases(spark, sample_dir))
    assert "IsNotNull(price_usd)" in dedup_plan and "received_at" not in dedup_plan


def test_welch_series_scans_once_and_prunes_user_ids(spark, sample_dir, plan_of):
    plan = plan_of(series.welch_over_time(spark, sample_dir))
    assert plan.count("ReadSchema") == 1
    assert "user_pseudo_id" not in plan and "Join" not in plan


@pytest.mark.usefixtures("always_filtering")
def test_acquisitions_aggregate_only_install_day_events(spark, sample_dir, monkeypatch):
    input_counts = []
    original_user_days = acquisitions.user_days

    def spy_user_days(events, attributes):
        input_counts.append(events.count())
        return original_user_days(events, attributes)

    events = Inputs(spark, sample_dir)["user_events"]
    monkeypatch.setattr(acquisitions, "user_days", spy_user_days)
    unfiltered = acquisitions.installs_among(
        original_user_days(events, acquisitions.ATTRIBUTES)
    )
    assert_rows_equal(acquisitions.daily_acquisitions(events), unfiltered)
    required_count = acquisitions.acquisition_day_events(events).count()
    assert required_count <= input_counts[0] <= 1.01 * required_count < events.count()
