"""Cumulative daily statistics for one slice of a two-sample comparison.

A measure function takes the slice's sorted distinct values ``x``, their counts to date in the
baseline (``a``) and in the other arm (``b``), and the ``request`` row that holds its parameters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

MeasureFn = Callable[[np.ndarray, np.ndarray, np.ndarray, dict], dict]


def make_cogroup_scan(
    measure_fn: MeasureFn, schema: pa.Schema
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a cogroup function that evaluates each request on the values received up to its day."""

    def scan(values: pa.Table, requests: pa.Table) -> pa.Table:
        x, value_idx = np.unique(values["value"].to_numpy(), return_inverse=True)
        arrival_days, delta_a, delta_b = (
            values[name].to_numpy() for name in ("arrival_day", "a", "b")
        )
        day_order = np.argsort(arrival_days)
        a = np.zeros(len(x))
        b = np.zeros(len(x))
        offset = 0
        results = []
        for request in requests.sort_by("day").to_pylist():
            stop = np.searchsorted(
                arrival_days, request["day"], side="right", sorter=day_order
            )
            new_rows, offset = day_order[offset:stop], stop
            np.add.at(a, value_idx[new_rows], delta_a[new_rows].astype(float))
            np.add.at(b, value_idx[new_rows], delta_b[new_rows].astype(float))
            results.append(request | measure_fn(x, a, b, request))
        return pa.Table.from_pylist(results, schema)

    return scan


def value_at_rank(x: np.ndarray, a: np.ndarray, b: np.ndarray, request: dict) -> dict:
    """Return the value at a 0-based ``rank`` within the slice, pooling both samples."""
    return {
        "value": x[np.searchsorted(np.cumsum(a + b), request["rank"], side="right")]
    }


def clipped_moments(x: np.ndarray, a: np.ndarray, b: np.ndarray, request: dict) -> dict:
    """Return each sample's summary statistics after clipping to the request's bounds."""
    clipped = np.clip(x, request["lower_bound"], request["upper_bound"])

    def summarize(counts: np.ndarray) -> dict:
        observed, n = clipped[counts > 0], counts.sum()
        if n == 0:
            return {"n": 0}
        mean = (counts * clipped).sum() / n
        m2 = (counts * (clipped - mean) ** 2).sum()
        return {
            "n": int(n),
            "mean": mean,
            "m2": m2,
            "low": observed[0],
            "high": observed[-1],
        }

    return {"baseline": summarize(a), "sample": summarize(b)}


def clipped_rank_sums(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, request: dict
) -> dict:
    """Return U and the tie term for values between the bounds, and the row counts at each bound."""
    lower = request["lower_bound"]
    upper = request["upper_bound"]
    start = len(x) if lower == upper else np.searchsorted(x, lower, side="right")
    stop = max(start, np.searchsorted(x, upper, side="left"))
    inner_a, inner_b = a[start:stop], b[start:stop]
    tie_counts = inner_a + inner_b
    return {
        "low_a": a[:start].sum(),
        "low_b": b[:start].sum(),
        "inner_a": inner_a.sum(),
        "inner_b": inner_b.sum(),
        "high_a": a[stop:].sum(),
        "high_b": b[stop:].sum(),
        "inner_u": (inner_a * (np.cumsum(inner_b) - inner_b / 2)).sum(),
        "inner_ties": (tie_counts * (tie_counts * tie_counts - 1)).sum(),
    }
