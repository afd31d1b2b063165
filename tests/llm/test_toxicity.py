"""Test weakly supervised toxicity scoring: held-out accuracy, label model, synthetic edge cases."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from liftledger.llm import toxicity
from liftledger.llm.label_model import ABSTAIN, NO, YES, LabelModel
from liftledger.llm.queries import held_out, table, toxicity_model, toxicity_scores
from liftledger.llm.toxicity import fit_toxicity
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    make_df,
    edge_case_rows,
    random_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = toxicity_scores(spark, data_dir).join(
        table(spark, data_dir, "labels"), "doc_id"
    )
    holdout_pdf = scores.where("held_out").toPandas()
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.9
    assert holdout_pdf.toxic[holdout_pdf.predicted == 1].mean() > 0.95


def test_held_out_labels_do_not_leak_and_explicit_abuse_is_flagged(
    spark, sample_dir, tmp_path
):
    docs = table(spark, sample_dir, "documents")
    labels = table(spark, sample_dir, "labels")
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    model, flipped_model = (
        toxicity_model(spark, docs, data_dir) for data_dir in (sample_dir, tmp_path)
    )
    assert_rows_equal(
        *(
            m.score(docs).selectExpr("doc_id", "round(score, 5)")
            for m in (model, flipped_model)
        )
    )

    texts = [
        "kill yourself",
        "I will kill you",
        "fuck this fucking shit",
        "I will call you",
        "",
    ]
    scored = sorted(model.score(documents(spark, enumerate(texts))).collect())
    assert [row.predicted for row in scored] == [1, 1, 1, 0, 0]


def test_joint_distribution_sums_to_one_and_posteriors_follow_bayes_rule():
    rng = np.random.default_rng(1)
    vote_patterns = np.array([*itertools.product(range(3), repeat=4)])
    counts = rng.integers(1, 50, len(vote_patterns)) * (
        1 + 20 * (vote_patterns[:, 0] == vote_patterns[:, 1])
    )
    model = LabelModel.fit(
        vote_patterns, counts, rng.choice([0, 1, np.nan, np.nan], len(vote_patterns))
    )
    assert (model.parents >= 0).any()

    def joint_probability(pattern, label):
        parent_votes = [
            ABSTAIN if parent < 0 else pattern[parent] for parent in model.parents
        ]
        likelihoods = (
            model.tables[n, label, parent_votes[n], vote]
            for n, vote in enumerate(pattern)
        )
        return model.prior[label] * math.prod(likelihoods)

    joint_neg, joint_pos = (
        np.array([joint_probability(pattern, label) for pattern in vote_patterns])
        for label in (0, 1)
    )
    assert joint_neg.sum() + joint_pos.sum() == pytest.approx(1)
    assert model.posterior(vote_patterns) == pytest.approx(
        joint_pos / (joint_neg + joint_pos)
    )


def test_distributed_fit_matches_local_fit_with_large_vocabulary(spark, monkeypatch):
    rows = [(n, " ".join(random_words(n, 30, 200))) for n in range(600)]
    rows += [
        (n, " ".join(f"s{(n + w) // 4}x{w}" for w in range(100)))
        for n in range(600, 1600)
    ]
    rows += [(n, " ".join(random_words(n, 5, 200))) for n in range(1600, 9000)]
    docs = documents(spark, rows)
    labels = make_df(
        spark, [(n, int(600 <= n < 1600)) for n in range(8000)], LABELS_SCHEMA
    )
    local_model = fit_toxicity(docs, labels)
    assert len(local_model.vocabulary) > 24_000
    monkeypatch.setattr(toxicity, "_LOCAL_BALLOTS", 0)
    assert fit_toxicity(docs, labels).label_model.tables == pytest.approx(
        local_model.label_model.tables
    )


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.8, 0.7, 0.75])
    is_correct = rng.random((len(y_true), 6)) < accuracies
    votes = np.where(is_correct == y_true[:, None], YES, NO)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    votes = np.column_stack([votes, votes[:, 5]])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(vote_patterns, counts, np.full(len(counts), np.nan))

    assert model.parents[6] == 5 or model.parents[5] == 6
    assert model.accuracies[:6] == pytest.approx(accuracies, abs=0.02)
    assert model.prior[1] == pytest.approx(0.3, abs=0.02)
    # One accurate labelling function outweighs a less accurate one and its duplicate.
    assert model.posterior(np.array([[NO, *[ABSTAIN] * 4, YES, YES]]))[0] < 0.2


def test_classifier_generalises_beyond_labelling_functions_without_labels(spark):
    rows = [(n, " ".join(random_words(n, 30, 200))) for n in range(300)]
    toxic_suffix = " stupid idiot scum zorblat"
    rows += [
        (n, " ".join(random_words(n, 20, 200)) + toxic_suffix) for n in range(300, 340)
    ]
    model = fit_toxicity(documents(spark, rows))
    texts = ["w1 w2", "w1 zorblat", "w1 " * 40 + "STUPID idiot, scum! zorblat"]
    clean_row, learned_term_row, toxic_row = sorted(
        model.score(documents(spark, enumerate(texts))).collect()
    )
    assert (clean_row.predicted, toxic_row.predicted) == (0, 1)
    assert learned_term_row.score > 5 * clean_row.score


def test_flags_toxic_texts_when_their_terms_also_occur_in_long_clean_texts(spark):
    rows = [(n, " ".join(random_words(n, 40, 200))) for n in range(80)]
    rows += [
        (n, " ".join([*random_words(n, 4000, 200), "grumph", "snarl"]))
        for n in range(80, 100)
    ]
    rows += [
        (n, " ".join([*random_words(n, 20, 200), "grumph", "snarl"]))
        for n in range(100, 106)
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(
        docs, make_df(spark, [(n, int(n >= 100)) for n in range(105)], LABELS_SCHEMA)
    )
    flagged = model.score(docs).where("predicted = 1").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(100, 106))


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    rows = [
        (n, " ".join(random_words(n, 30, 200))) for n in range(60)
    ] + edge_case_rows()
    rows += [(n, f"grumph snarl w{n}") for n in range(60, 70)]
    labels = [(n, int(n >= 60)) for n in range(70)] + [
        (None, 1),
        (3, None),
        (61, 0),
        (777, 1),
    ]
    docs = documents(spark, rows)
    result = fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA)).score(docs)
    actual = result.collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert sorted(row.doc_id for row in actual if row.predicted) == list(range(60, 70))
    assert {row.score for row in actual if not row.text} == {0}
    assert_extras_pass_through(result, but=["score"])


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert not model.score(documents(spark, [])).collect()
    assert model.score(documents(spark, [(1, "any text")])).first().predicted == 0
