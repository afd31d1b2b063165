"""Early revenue and payer predictions for new users, so experiments can be decided sooner.

Both models are Spark ML pipelines trained on a user's first days of activity. Counts and amounts
are log-transformed, so neither a high spender nor a shared placeholder ID can dominate a fit.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count, count_if, expr, lit, substring

from liftledger.columns import (
    ACQUISITION_DATE,
    ACQUISITIONS,
    AD,
    AGE_DAY,
    DAY,
    IAP,
    USER,
)
from liftledger.functions.scalars import all_not_null
from liftledger.operators.acquisitions import daily_acquisitions
from liftledger.operators.cohorts import join_member_days
from liftledger.operators.coverage import Events
from liftledger.operators.engagement import filter_mature_members
from liftledger.operators.revenue import dedup_purchases
from liftledger.scaling import union_all

NUMERIC_FEATURES = [
    "game_events",
    "ad_events",
    "ad_revenue",
    "coin_events",
    "purchases",
    "iap_revenue",
]
CATEGORICAL_FEATURES = ["country", "medium"]
FEATURE_HASH_BUCKETS = 128
RIDGE_PENALTY = 1e-3


def is_holdout() -> Column:
    """Return true for the 25% of users held out from training. A user's installs share a split."""
    return substring(USER, -1, 1).isin("0", "1", "2", "3")


def daily_activity(events: Events) -> DataFrame:
    """Aggregate ``NUMERIC_FEATURES`` per user and day from all three event tables."""
    currency_events = events[IAP]
    activity = union_all(
        [
            events[ACQUISITIONS].selectExpr(USER, DAY, "1 AS game_events"),
            events[AD].selectExpr(USER, DAY, "1 AS ad_events", "ad_revenue"),
            currency_events.filter("price_usd IS NULL").selectExpr(
                USER, DAY, "1 AS coin_events"
            ),
            dedup_purchases(currency_events).selectExpr(
                USER, DAY, "int(price_usd > 0) AS purchases", "price_usd AS iap_revenue"
            ),
        ]
    )
    sum_exprs = [
        expr(f"coalesce(sum({feature}), 0) AS {feature}")
        for feature in NUMERIC_FEATURES
    ]
    return activity.filter(all_not_null(USER, DAY)).groupBy(USER, DAY).agg(*sum_exprs)


def build_early_features(
    events: Events, seen_through: int, last_day: int | None = None
) -> DataFrame:
    """Build one feature row per acquisition, using activity through age ``seen_through``.

    The labels ``actual_revenue`` and ``paid`` cover the following days, through age ``last_day``.
    """
    acquisitions = daily_acquisitions(
        events[ACQUISITIONS], CATEGORICAL_FEATURES
    ).select(ACQUISITION_DATE, USER, *CATEGORICAL_FEATURES)
    members = acquisitions.withColumn("last_day", lit(last_day or seen_through))
    feature_filter = f"FILTER (WHERE {AGE_DAY} <= {seen_through})"
    label_filter = f"FILTER (WHERE {AGE_DAY} > {seen_through})"
    return (
        join_member_days(members, daily_activity(events), "left")
        .groupBy(*acquisitions.columns)
        .agg(
            *[
                expr(f"log1p(greatest(sum({name}) {feature_filter}, 0)) AS {name}")
                for name in NUMERIC_FEATURES
            ],
            expr(
                f"coalesce(sum(ad_revenue + iap_revenue) {label_filter}, 0) AS actual_revenue"
            ),
            expr(f"coalesce(sum(purchases) {label_filter}, 0) > 0 AS paid"),
        )
    )


def build_revenue_examples(events: Events, latest: date) -> DataFrame:
    """Build examples from mature acquisitions to predict revenue on days 3-13 from days 0-2."""
    return filter_mature_members(
        build_early_features(events, seen_through=2, last_day=13), latest, days=14
    )


def build_payer_examples(events: Events, latest: date) -> DataFrame:
    """Build examples from mature acquisitions to predict who pays on days 1-7 from install day."""
    return filter_mature_members(
        build_early_features(events, seen_through=0, last_day=7), latest, days=8
    )


def _output_transformer(expression: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {expression} FROM __THIS__")


def _fit_pipeline(
    examples: DataFrame, label: Column, family: str, output_expr: str
) -> PipelineModel:
    stages = [
        FeatureHasher(
            inputCols=CATEGORICAL_FEATURES,
            outputCol="traits",
            numFeatures=FEATURE_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "traits"], outputCol="features"),
        GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY, tol=1e-3),
        _output_transformer(output_expr),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", label.cast("double"))
    )


def train_revenue_model(examples: DataFrame) -> PipelineModel:
    """Train a ridge regression for ``predicted_revenue``, or a constant if all labels are equal.

    The target is the inverse hyperbolic sine of revenue, which is roughly linear for small amounts
    and logarithmic for large amounts and refunds, so every label contributes and none dominates.
    """
    min_revenue, max_revenue = examples.agg(
        F.min("actual_revenue"), F.max("actual_revenue")
    ).first()
    if min_revenue == max_revenue:
        return PipelineModel(
            [_output_transformer(f"double({max_revenue or 0}) AS predicted_revenue")]
        )
    output_expr = "sinh(greatest(prediction, 0)) AS predicted_revenue"
    return _fit_pipeline(examples, asinh("actual_revenue"), "gaussian", output_expr)


def train_payer_model(examples: DataFrame) -> PipelineModel:
    """Train a logistic regression for ``probability``, or a smoothed rate if a class is missing."""
    row_count, payer_count = examples.agg(count("*"), count_if("paid")).first()
    if payer_count in (0, row_count):
        return PipelineModel(
            [
                _output_transformer(
                    f"double({(payer_count + 0.5) / (row_count + 1)}) AS probability"
                )
            ]
        )
    return _fit_pipeline(examples, col("paid"), "binomial", "prediction AS probability")
