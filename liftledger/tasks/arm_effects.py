"""The final step of a regression on arms: solving the normal equations, one per experiment arm."""

from __future__ import annotations

import numpy as np
import pandas as pd


def solve_effects(links: pd.DataFrame) -> pd.DataFrame:
    """Solve for each arm's effect relative to the lowest arm; null for arms not connected to it.

    ``links`` has one row per pair of arms that share a stratum, including self-pairs, with the
    ``weight`` of their comparison and the weighted difference in means (``gap``).
    """
    arms = np.unique(links["experiment_group"])
    arm_idx, other_idx = np.searchsorted(
        arms, [links["experiment_group"], links["other_group"]]
    )
    weights = np.zeros((len(arms), len(arms)))
    weights[arm_idx, other_idx] = links["weight"]
    np.fill_diagonal(weights, 0)
    weighted_diffs = np.bincount(arm_idx, links["gap"])

    is_connected = np.arange(len(arms)) == 0
    for _ in arms:
        is_connected |= weights[is_connected].any(axis=0)
    free_idx = np.flatnonzero(is_connected)[1:]
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.where(is_connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], weighted_diffs[free_idx]
    )
    experiment = links["experiment_number"].iloc[0]
    return pd.DataFrame(
        {"experiment_number": experiment, "experiment_group": arms, "effect": effects}
    )
