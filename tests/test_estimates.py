"""Tests for reports with no reference SQL, using exact counts, brute force and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg

from liftledger.operators import prediction
from liftledger.operators.adjustments import covariate_adjusted_effect
from liftledger.operators.bootstrap import bootstrap_arpu_interval
from liftledger.operators.metrics import select_metric
from liftledger.plans import models
from liftledger.queries import behaviour, estimates
from liftledger.queries.inputs import Inputs
from liftledger.queries.shared_sql import EVENT_CTES, member_totals_sql
from liftledger.sources.tables import local_frame
from tests.builders import ad, make_cohort_report, day, event_tables, install, purchase
from tests.comparing import assert_rows_equal, connect_duckdb

ARM_KEYS = ["experiment_number", "experiment_group"]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def as_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def read_report_values(data_dir) -> pd.DataFrame:
    rows = pd.read_parquet(f"{data_dir}/report_rows.parquet").fillna(0)
    ad_revenue = rows.total_ad_revenue
    iap_revenue = rows.total_iap_revenue
    return rows.assign(ad=ad_revenue, iap=iap_revenue, total=ad_revenue + iap_revenue)


def assert_near_rank(estimate, values, quantile, tolerance):
    ordered, n = np.sort(values), len(values)
    ranks = np.clip(
        [np.floor((quantile - tolerance) * n), np.ceil((quantile + tolerance) * n) + 1],
        1,
        n,
    )
    lower, upper = ordered[ranks.astype(int) - 1]
    assert lower <= estimate <= upper


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    events = pd.read_parquet(f"{data_dir}/user_events.parquet")
    events = events.dropna(subset=[*ARM_KEYS, "event_date", "user_pseudo_id"])
    result = estimates.approx_cumulative_users(spark, data_dir).collect()
    assert len(result) == events.groupby([*ARM_KEYS, "event_date"]).ngroups
    arms = dict(list(events.groupby(ARM_KEYS)))
    for experiment, arm, event_date, *counts in result:
        arm_events = arms[experiment, arm]
        age_days = arm_events.event_date.map(event_date.__sub__).dt.days
        for estimate, lookback_days in zip(counts, [0, 6, np.inf]):
            exact = arm_events.user_pseudo_id[
                age_days.between(0, lookback_days)
            ].nunique()
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    arms = read_report_values(data_dir).groupby(ARM_KEYS)
    result = estimates.approx_variant_quantiles(spark, data_dir).collect()
    assert len(result) == arms.ngroups * 3 * 6
    for experiment, arm, metric, percentile, n, estimate in result:
        values = arms.get_group((experiment, arm))[metric]
        assert n == len(values)
        assert_near_rank(estimate, values, percentile / 100, 0.001)


def test_approx_winsorization_clips_to_reported_bounds(spark, data_dir):
    experiments = read_report_values(data_dir).groupby("experiment_number")
    for row in estimates.approx_winsorized_arpu(spark, data_dir).collect():
        rows = experiments.get_group(row.experiment_number)
        assert_near_rank(row.lower_bound, rows.total, 0.01, 0.0005)
        assert_near_rank(row.upper_bound, rows.total, 0.99, 0.0005)
        arm_totals = rows.total[rows.experiment_group == row.experiment_group]
        assert row.arpu == pytest.approx(
            arm_totals.clip(row.lower_bound, row.upper_bound).mean()
        )


def test_bootstrap_interval_matches_row_level_resampling(spark, data_dir):
    rng = np.random.default_rng(0)
    arms = {
        key: rows.total.to_numpy()
        for key, rows in read_report_values(data_dir).groupby(ARM_KEYS)
    }
    means = {key: rng.choice(v, (6000, len(v))).mean(axis=1) for key, v in arms.items()}
    result = estimates.bootstrap_arpu_interval(spark, data_dir).collect()
    assert len(result) == len(arms) - len({experiment for experiment, _ in arms})
    for experiment, arm, n_baseline, n_variant, difference, lower, upper in result:
        variant = (experiment, arm)
        baseline = min(key for key in arms if key[0] == experiment)
        assert (n_baseline, n_variant) == (len(arms[baseline]), len(arms[variant]))
        assert difference == pytest.approx(arms[variant].mean() - arms[baseline].mean())
        if min(n_baseline, n_variant) < 30:
            assert lower is None and upper is None
        else:
            bounds = np.quantile(
                means[variant] - means[baseline], [0.005, 0.07, 0.93, 0.995]
            )
            assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_bootstrap_captures_within_bucket_variance_regardless_of_row_order(spark):
    values = 1000.5 + np.random.default_rng(1).normal(0, 0.1, (2, 400))
    rows = select_metric(make_cohort_report(spark, dict(enumerate(values))))
    shuffled = rows.repartition(5, "value")
    first, second = (bootstrap_arpu_interval(df).first() for df in (rows, shuffled))
    assert (first.lower_limit, first.upper_limit) == (
        second.lower_limit,
        second.upper_limit,
    )
    normal_width = 2 * 1.96 * np.sqrt(values.var(axis=1).sum() / 400)
    assert first.upper_limit - first.lower_limit == pytest.approx(normal_width, rel=0.1)


def test_adjusted_effects_match_member_level_least_squares(spark, data_dir):
    first_week_sql = member_totals_sql("(SELECT *, 6 AS last_day FROM members)")
    members = connect_duckdb(data_dir).sql(f"{EVENT_CTES} FROM {first_week_sql}").df()
    expected = []
    for experiment, rows in members.groupby("experiment_number"):
        arms = pd.get_dummies(rows.experiment_group, dtype=float)
        design = np.c_[
            arms.iloc[:, 1:], pd.get_dummies(rows.country, dummy_na=True, dtype=float)
        ]
        coefficients = [
            0.0,
            *np.linalg.lstsq(design, rows.value, rcond=None)[0].round(9),
        ]
        for arm, coefficient in zip(arms, coefficients):
            expected.append((experiment, arm, int(arms[arm].sum()), coefficient))
    assert_rows_equal(behaviour.covariate_adjusted_effect(spark, data_dir), expected)


def test_adjusted_effect_is_null_unless_shared_countries_connect_arm_to_baseline(spark):
    rows = [
        (0, "a", 1.0),
        (1, "a", 3.0),
        (1, None, 10.0),
        (2, None, 15.0),
        (3, "b", 7.0),
    ]
    schema = {
        **dict.fromkeys(ARM_KEYS, "bigint"),
        "country": "string",
        "value": "double",
    }
    effects = covariate_adjusted_effect(
        local_frame(spark, [(1, *row) for row in rows], schema)
    )
    assert_rows_equal(
        effects, [(1, 0, 1, 0.0), (1, 1, 2, 2.0), (1, 2, 1, 7.0), (1, 3, 1, None)]
    )


def test_revenue_model_beats_mean_baseline_on_holdout(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.1")
    examples = prediction.build_revenue_examples(inputs.events(), inputs.latest_day())
    mean = (
        examples.where(~prediction.is_holdout()).agg(avg("actual_revenue")).first()[0]
    )
    scored = as_pandas(estimates.predict_user_revenue(spark, inputs.data_dir))
    actual = scored.actual_revenue
    predicted = scored.predicted_revenue
    assert set(scored.user_pseudo_id.str[-1]) == set("0123")
    assert (actual - predicted).abs().mean() < 0.95 * (actual - mean).abs().mean()
    positive_revenue = actual.clip(lower=0)
    assert (
        positive_revenue[predicted.nlargest(len(scored) // 5).index].sum()
        > 0.7 * positive_revenue.sum()
    )


@pytest.mark.parametrize("refund", [0, -4.99])
def test_revenue_model_handles_zero_inflated_labels(spark, refund):
    has_revenue = "id % 1250 = 7"
    examples = spark.range(60_000).selectExpr(
        "md5(string(id)) AS user_pseudo_id",
        *[f"'same' AS {name}" for name in prediction.CATEGORICAL_FEATURES],
        *[
            f"0D AS {name}"
            for name in prediction.NUMERIC_FEATURES
            if name != "ad_revenue"
        ],
        f"if({has_revenue}, 0.7D, 0) AS ad_revenue",
        f"CASE WHEN {has_revenue} THEN 3D WHEN id % 9000 = 1 THEN {refund} ELSE 0 END AS actual_revenue",
    )
    training = examples.where(~prediction.is_holdout())
    scored = prediction.train_revenue_model(training).transform(examples)
    scored = as_pandas(
        scored.where(prediction.is_holdout()).select(
            "actual_revenue", "predicted_revenue"
        )
    )
    actual = scored.actual_revenue
    predicted = scored.predicted_revenue
    mean = training.agg(avg("actual_revenue")).first()[0]
    assert (actual - predicted).abs().mean() < (actual - mean).abs().mean()
    assert predicted[actual > 0].min() > predicted[actual <= 0].max()


def test_payer_model_meets_auc_and_calibration_thresholds_on_holdout(spark, data_root):
    scored = as_pandas(estimates.payer_propensity(spark, f"{data_root}/sf0.1"))
    n_payers = scored.paid.sum()
    n_non_payers = (~scored.paid).sum()
    rank_sum = scored.probability.rank()[scored.paid].sum()
    assert (rank_sum - n_payers * (n_payers + 1) / 2) / (n_payers * n_non_payers) > 0.75
    assert 0.75 < scored.probability.mean() / scored.paid.mean() < 1.3


def test_feature_window_ends_where_label_window_starts(spark):
    events = event_tables(
        spark,
        [install(2, "old enough"), install(3, "too recent")],
        [ad(number, "old enough", 2.0**number) for number in (1, 4, 5, 15, 16)],
        [purchase(5, "old enough", 0.5), purchase(5, "old enough", 0.5)],
    )
    examples = prediction.build_revenue_examples(events, latest=day(15))
    actual = examples.select("ad_revenue", "iap_revenue", "actual_revenue")
    assert_rows_equal(actual, [(np.log1p(2**4), 0.0, 2**5 + 2**15 + 0.5)])


def test_saved_model_reproduces_holdout_scores_and_scores_later_cohorts(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    path = str(tmp_path / "model")
    examples = prediction.build_payer_examples(inputs.events(), inputs.latest_day())
    join_keys = ["acquisition_date", "user_pseudo_id"]
    holdout = models.train_and_evaluate(examples, prediction.train_payer_model, path)
    all_scores = models.score(
        prediction.build_early_features(inputs.events(), seen_through=0), path
    )
    assert all_scores.where("probability BETWEEN 0 AND 1").count() > examples.count()
    rescored = all_scores.select(*join_keys, "probability").join(
        holdout.select(*join_keys), join_keys
    )
    assert_rows_equal(rescored, holdout.select(*join_keys, "probability"))


@pytest.mark.parametrize("trained_on", [[], ["never pays"]])
def test_models_handle_empty_or_single_class_training_data(spark, tmp_path, trained_on):
    events = event_tables(
        spark, [install(1, user) for user in ["held out 0", *trained_on]]
    )
    examples = prediction.build_revenue_examples(events, latest=day(20))
    payers = models.train_and_evaluate(
        examples, prediction.train_payer_model, f"{tmp_path}/a"
    )
    revenue = models.train_and_evaluate(
        examples, prediction.train_revenue_model, f"{tmp_path}/b"
    )
    assert (
        0 < payers.first().probability <= 0.5 and revenue.first().predicted_revenue == 0
    )
