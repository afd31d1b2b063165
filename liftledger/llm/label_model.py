"""A generative label model for noisy, correlated labelling functions (LFs) and a latent binary label.

Given the label, the LFs form a Chow-Liu tree in which each depends on at most one other. The tree
links the LFs with the highest conditional mutual information, so redundant LFs are not
double-counted. The model is fitted by expectation-maximisation (EM). Each iteration needs only
fixed-size sufficient statistics, regardless of the number of examples.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

ABSTAIN, NO, YES = range(3)

_MAX_ITERATIONS = 100
# EM stops when an iteration improves the log-likelihood per example by less than this.
_TOLERANCE = 1e-6
# Minimum mutual information for two LFs to be dependent, in nats and as a fraction of the smaller
# of their entropies. Weaker edges would absorb agreement that is explained by the label itself.
_MIN_DEPENDENCE, _MIN_DEPENDENT_SHARE = 0.002, 0.1
# Pseudocounts (abstain, no, yes) per label. They encode that LFs are better than chance, and are
# weighted by the class prior so that an LF that always abstains favours neither label.
_VOTE_PSEUDOCOUNTS = np.array([[1.0, 1.0, 0.1], [1.0, 0.1, 1.0]])
_LABEL_PSEUDOCOUNTS = np.array([0.9, 0.1])


@dataclass(frozen=True)
class LabelModel:
    """A fitted tree-structured label model.

    ``tables[lf, label, parent_vote, vote]`` is a conditional probability. ``parents`` is -1 for an
    LF without a parent.
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    # Accuracy of each LF when it does not abstain.
    accuracies: np.ndarray
    # Mutual information of each pair of LFs, conditional on the label.
    dependence: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit on distinct vote vectors, their counts and their labels (NaN if unlabelled)."""
        is_unlabelled = np.isnan(labels)
        scale = unlabelled_weight(
            counts[~is_unlabelled].sum(), counts[is_unlabelled].sum()
        )
        weights = np.where(is_unlabelled, scale, 1.0) * counts
        return cls.fit_by(
            lambda model: expected_sufficient_stats(model, votes, weights, labels)
        )

    @classmethod
    def fit_by(cls, e_step: Callable[[LabelModel | None], np.ndarray]) -> LabelModel:
        """Run EM, where ``e_step`` sums ``expected_sufficient_stats`` over all examples."""
        stats, best_log_likelihood = e_step(None), -np.inf
        for _ in range(_MAX_ITERATIONS):
            model = cls._maximise(stats[2:])
            stats = e_step(model)
            log_likelihood, total_weight = stats[:2]
            if log_likelihood <= best_log_likelihood + _TOLERANCE * total_weight:
                break
            best_log_likelihood = log_likelihood
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of "yes" for each vote vector."""
        log_p_no, log_p_yes = self.log_joint(votes)
        return np.exp(log_p_yes - np.logaddexp(log_p_no, log_p_yes))

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probabilities of each vote vector with "no" and with "yes"."""
        lfs = np.arange(votes.shape[1])
        likelihoods = self.tables[lfs, :, _parent_votes(votes, self.parents), votes]
        return (np.log(likelihoods).sum(axis=1) + np.log(self.prior)).T

    @classmethod
    def _maximise(cls, pair_counts: np.ndarray) -> LabelModel:
        """Run the M-step: estimate the model from per-label vote counts for each pair of LFs."""
        n_lfs = math.isqrt(len(pair_counts) // 18)
        lfs = np.arange(n_lfs)
        pair_counts = pair_counts.reshape(2, n_lfs, 3, n_lfs, 3).transpose(
            1, 3, 0, 2, 4
        )
        marginals = pair_counts[lfs, lfs].sum(axis=2)
        prior = marginals[0].sum(axis=1) + _LABEL_PSEUDOCOUNTS
        pseudocounts = _VOTE_PSEUDOCOUNTS * prior[:, None] / prior.sum()
        smoothed = marginals + pseudocounts
        accuracies = (smoothed[:, 0, NO] + smoothed[:, 1, YES]) / smoothed[
            :, :, [NO, YES]
        ].sum(axis=(1, 2))

        joint = pair_counts + 1e-9
        row_sums = joint.sum(axis=4, keepdims=True)
        col_sums = joint.sum(axis=3, keepdims=True)
        independent = row_sums * col_sums / joint.sum(axis=(3, 4), keepdims=True)
        mutual_info = (joint * np.log(joint / independent)).sum(
            axis=(2, 3, 4)
        ) / prior.sum()

        parents = _maximum_spanning_tree(mutual_info)
        tables = pair_counts[parents, lfs]
        tables[parents < 0] = 0
        tables[parents < 0, :, ABSTAIN] = marginals[parents < 0]
        tables += pseudocounts[:, None]
        tables /= tables.sum(axis=3, keepdims=True)
        return cls(prior / prior.sum(), parents, tables, accuracies, mutual_info)


def unlabelled_weight(n_labelled: int, n_unlabelled: int) -> float:
    """Return a sample weight that caps the total unlabelled weight at the total labelled weight.

    This keeps the latent label aligned with the known labels at any corpus size, rather than with
    some other signal that the LFs agree on.
    """
    return min(1.0, n_labelled / n_unlabelled) if n_labelled and n_unlabelled else 1.0


def expected_sufficient_stats(
    model: LabelModel | None, votes: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood, total weight and per-label pairwise vote counts as one vector.

    Without a model, missing labels are estimated as the fraction of yes votes.
    """
    if model is None:
        n_yes = (votes == YES).sum(axis=1)
        n_no = (votes == NO).sum(axis=1)
        posteriors = n_yes / np.maximum(n_yes + n_no, 1)
        log_likelihoods = np.zeros(len(votes))
    else:
        log_p_no, log_p_yes = model.log_joint(votes)
        log_marginal = np.logaddexp(log_p_no, log_p_yes)
        posteriors = np.exp(log_p_yes - log_marginal)
        log_likelihoods = np.select(
            [labels == 0, labels == 1], [log_p_no, log_p_yes], log_marginal
        )
    p_yes = np.where(np.isnan(labels), posteriors, labels)
    one_hot = np.eye(3)[votes].reshape(len(votes), 3 * votes.shape[1])
    pair_counts = [
        one_hot.T * (p_label * weights) @ one_hot for p_label in (1 - p_yes, p_yes)
    ]
    return np.concatenate(
        [[log_likelihoods @ weights, weights.sum()], np.ravel(pair_counts)]
    )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, ABSTAIN, votes[:, parents])


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree, with weak edges pruned."""
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        in_tree[child] = True
        entropy = min(mutual_info[parent, parent], mutual_info[child, child])
        if edge_weights[parent, child] >= max(
            _MIN_DEPENDENCE, _MIN_DEPENDENT_SHARE * entropy
        ):
            parents[child] = parent
    return parents
