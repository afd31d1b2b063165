"""Mann-Whitney U test of each arm against the baseline.

Most users generate no revenue, so rows are first counted per distinct value. This collapses the
large tie at zero to one row before sorting. U is then computed within bounded slices of the sorted
values, and across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from liftledger.columns import VALUE, VARIANT_KEYS
from liftledger.functions.distributions import normal_two_sided
from liftledger.operators.arms import BASELINE, pair_with_baseline
from liftledger.operators.ordering import SLICE, so_far, sort_into_slices
from liftledger.tasks.exact_rank import exact_rank_p

RANK_METHODS = ("auto", "normal")
# The exact test applies when there are no ties and either sample has at most this many rows.
EXACT_MAX_ROWS = 8


def with_rank_p_values(rank_stats: DataFrame, method: str = "auto") -> DataFrame:
    """Add the two-sided ``p_value`` (null where ``u`` is null) and the ``method`` used.

    Requires ``n_baseline``, ``n_variant``, ``u`` and ``ties``, the sum of t^3 - t over groups of t
    equal values. The normal approximation applies tie and continuity corrections.
    """
    if method not in RANK_METHODS:
        raise ValueError(f"method must be one of {RANK_METHODS}, not {method!r}")
    n = "double(n_baseline + n_variant)"
    n_pairs = "(double(n_baseline) * n_variant)"
    u_deviation = f"(abs(u - {n_pairs} / 2) - 0.5)"
    u_stddev = f"sqrt({n_pairs} / 12 * ({n} + 1 - try_divide(ties, {n} * ({n} - 1))))"
    normal_p = normal_two_sided(
        expr(f"if({u_deviation} <= 0, 0, try_divide({u_deviation}, {u_stddev}))")
    )
    if method == "normal":
        return rank_stats.withColumns(
            {"method": lit("normal"), "p_value": normal_p}
        ).drop("ties")
    is_exact = expr(f"ties = 0 AND least(n_baseline, n_variant) <= {EXACT_MAX_ROWS}")
    exact_p = exact_rank_p(
        when(is_exact, col("u")), col("n_baseline"), col("n_variant")
    )
    return rank_stats.withColumns(
        {
            "method": when(is_exact, "exact").otherwise("normal"),
            "p_value": coalesce(exact_p, normal_p),
        }
    ).drop("ties")


def mann_whitney_test(
    rows: DataFrame, by: Sequence[str] = (), method: str = "auto"
) -> DataFrame:
    """Test each non-baseline arm against its experiment's baseline, within each ``by`` group.

    ``u`` counts the pairs in which the baseline value is greater, with ties counting as half.
    Comparisons where either sample is empty are omitted.
    """
    comparison_keys = [*VARIANT_KEYS, BASELINE, *by]
    value_counts = (
        pair_with_baseline(rows)
        .groupBy(*comparison_keys, VALUE)
        .agg(expr("count_if(in_baseline) AS a"), expr("count_if(NOT in_baseline) AS b"))
    )
    slice_stats = (
        sort_into_slices(value_counts, [VALUE, *comparison_keys])
        .withColumn(
            "b_so_far", F.sum("b").over(so_far([*comparison_keys, SLICE], VALUE))
        )
        .groupBy(*comparison_keys, SLICE)
        .agg(
            expr("sum(a * (b_so_far - b / 2)) AS u"),
            expr("sum(double(a + b - 1) * (a + b) * (a + b + 1)) AS ties"),
            F.sum("a").alias("a"),
            F.sum("b").alias("b"),
        )
    )
    rank_stats = (
        slice_stats.withColumn(
            "b_below", F.sum("b").over(so_far(comparison_keys, SLICE)) - col("b")
        )
        .groupBy(*comparison_keys)
        .agg(
            F.sum("a").alias("n_baseline"),
            F.sum("b").alias("n_variant"),
            expr("sum(u + double(a) * b_below) AS u"),
            F.sum("ties").alias("ties"),
        )
    )
    return with_rank_p_values(
        rank_stats.filter("n_baseline > 0 AND n_variant > 0"), method
    )
