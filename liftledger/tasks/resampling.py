"""Bootstrap replicates of an experiment's arm means, drawn from per-arm histograms."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _bootstrap_means(
    buckets: pd.DataFrame, replicates: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample means from multinomial bucket counts, adding noise for the within-bucket variance."""
    buckets = buckets.sort_values("bucket")
    row_count = buckets["n"].sum()
    probabilities = buckets["n"].to_numpy() / row_count
    moments = buckets[["mean", "variance"]].to_numpy()
    draws = [
        rng.multinomial(row_count, probabilities) @ moments for _ in range(replicates)
    ]
    totals, variances = np.transpose(draws)
    return rng.normal(totals, np.sqrt(variances)) / row_count


def bootstrap_difference_intervals(
    histograms: pd.DataFrame, level: float, replicates: int, seed: int
) -> pd.DataFrame:
    """Return percentile intervals for each arm's mean minus the lowest arm's, in one experiment."""
    experiment = histograms["experiment_number"].iloc[0]
    rng = np.random.default_rng([seed, abs(int(experiment))])
    (_, baseline_means), *treatment_arms = (
        (arm, _bootstrap_means(buckets, replicates, rng))
        for arm, buckets in histograms.groupby("experiment_group")
    )
    quantiles = [(1 - level) / 2, (1 + level) / 2]
    return pd.DataFrame(
        [
            (
                experiment,
                arm,
                *np.quantile(means - baseline_means, quantiles, method="inverted_cdf"),
            )
            for arm, means in treatment_arms
        ],
        columns=["experiment_number", "experiment_group", "lower_limit", "upper_limit"],
    )
