"""Exact Mann-Whitney p-values for comparisons in which one sample is very small."""

from __future__ import annotations

from functools import cache
from itertools import combinations, pairwise
from math import comb, lcm

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, pandas_udf


def _partition_counts(parts: int) -> list[int]:
    """Return, at index x, the number of integer partitions of 0..x into at most ``parts`` parts."""
    counts = [1] * (lcm(*range(1, parts + 1)) * (parts + 1))
    for part in range(1, parts + 1):
        for x in range(part, len(counts)):
            counts[x] += counts[x - part]
    return counts


def _extrapolate_partition_count(counts: list[int], parts: int, x: int) -> int:
    """Extrapolate ``_partition_counts`` to index x; it is a polynomial on each residue class."""
    period = len(counts) // (parts + 1)
    steps, residue = divmod(x, period)
    differences, total = counts[residue::period], 0
    for order in range(min(parts, steps) + 1):
        total += comb(steps, order) * differences[0]
        differences = [curr - prev for prev, curr in pairwise(differences)]
    return total


def _two_sided_p(u: int, n_small: int, n_large: int, counts: list[int]) -> float:
    """Return twice the smaller tail of U, using inclusion-exclusion on its generating function."""
    tail_end = min(u, n_small * n_large - u)
    tail_count = 0
    for subset_size in range(n_small + 1):
        for factors in combinations(range(1, n_small + 1), subset_size):
            remainder = tail_end - subset_size * n_large - sum(factors)
            if remainder >= 0:
                tail_count += (-1) ** subset_size * _extrapolate_partition_count(
                    counts, n_small, remainder
                )
    return min(1.0, 2 * tail_count / comb(n_small + n_large, n_small))


def exact_rank_p(u: Column, n_a: Column, n_b: Column) -> Column:
    """Return the two-sided p-value of U for samples without ties; null where ``u`` is null.

    Time and memory depend only on the smaller sample, so the other can be any size.
    """

    def compute_p_values(
        u_stats: pd.Series, small_sizes: pd.Series, large_sizes: pd.Series
    ) -> pd.Series:
        get_counts = cache(_partition_counts)
        p_values = [
            (
                None
                if pd.isna(u)
                else _two_sided_p(int(u), int(m), int(n), get_counts(int(m)))
            )
            for u, m, n in zip(u_stats, small_sizes, large_sizes)
        ]
        return pd.Series(p_values, dtype="float64")

    return pandas_udf(compute_p_values, "double")(
        u, least(n_a, n_b), greatest(n_a, n_b)
    )
