"""Tests that daily volumes are exact for edge cases and hot keys, and shuffle each event once."""

import re

import pytest
from pyspark.sql.functions import count_distinct

from liftledger.operators.coverage import daily_volumes
from liftledger.scaling import shard_hot_keys
from tests.builders import day
from tests.comparing import assert_rows_equal

PURCHASES_SCHEMA = (
    "event_date date, user_pseudo_id string, price_usd double, received_at int"
)


def make_purchases_df(spark, rows):
    return spark.createDataFrame(
        [(*row, index) for index, row in enumerate(rows)], PURCHASES_SCHEMA
    )


@pytest.mark.parametrize("huge", [False, True])
def test_counts_are_exact_with_nulls_duplicates_and_hot_keys(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    prices = [
        None,
        None,
        0.0,
        -0.0,
        float("nan"),
        float("nan"),
        *map(float, range(1, 15)),
    ]
    rows = [(day(1), user, price) for user in ("ann", None) for price in prices]
    rows += [
        (day(1), "", 1.0),
        (day(3), "ann", 1.0),
        (day(3), None, None),
        (None, "ann", 1.0),
    ]
    expected = [
        ("iap", day(1), 41, 2, 20, 37, 6),
        ("iap", day(2), 0, 0, 0, 0, 0),
        ("iap", day(3), 2, 1, 1, 1, 0),
    ]
    assert_rows_equal(
        daily_volumes({"iap": make_purchases_df(spark, rows)}, day(1), day(3)), expected
    )


def test_events_are_shuffled_by_user_only_once(spark):
    volumes = daily_volumes(
        {"iap": make_purchases_df(spark, [(day(1), "ann", 1.0)])}, day(1)
    )
    plan = volumes._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall(r"Exchange hashpartitioning\((\S+, )*user_pseudo_id", plan)) == 1
    )


@pytest.mark.usefixtures("as_if_huge")
def test_shards_only_hot_keys_and_colocates_duplicates(spark):
    rows = [(key, value) for key in ("hot", None) for value in range(20)] * 2 + [
        ("cold", 0)
    ]
    sharded = shard_hot_keys(
        spark.createDataFrame(rows, "key string, value int"), ["key"]
    )
    is_sharded_by_key = sharded.groupBy("key").agg(count_distinct("_shard") > 4)
    assert dict(is_sharded_by_key.collect()) == {"hot": True, None: True, "cold": False}
    assert sharded.distinct().count() == 41
