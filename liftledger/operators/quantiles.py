"""Exact, linearly interpolated quantiles of ``value`` for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. This module uses two scans
instead: the first counts rows in log-scale buckets to locate the target ranks, and the second sorts
only the distinct values in the buckets containing them. Both scans aggregate before they shuffle.

The input is read twice, so it must come from a stored table or a checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from liftledger.columns import VALUE
from liftledger.functions.scalars import clip, log_bucket, all_not_null
from liftledger.operators import ordering
from liftledger.operators.ordering import with_running_total, so_far
from liftledger.scaling import broadcast_if_small, checkpoint, join_null_safe

BUCKETS_PER_DOUBLING = 32
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

Fraction = float | Decimal


def quantile_position_sql(fraction: Fraction, count_expr: str) -> str:
    """Return SQL for a quantile's 0-based sorted position, using exact decimal arithmetic."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {fraction}")
    decimal_fraction = round(Decimal(str(fraction)), 12).normalize()
    return f"({decimal_fraction:f}BD * ({count_expr} - 1))"


def order_statistics(
    rows: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, Fraction],
    pool: str | None = None,
) -> DataFrame:
    """Return the two values that bracket each named quantile, per group.

    Each name becomes a struct of ``below``, ``above`` and the interpolation ``weight`` of
    ``above``. If ``pool`` names one of the ``by`` columns, the result also includes groups pooled
    across all values of that column, with the column set to null.
    """
    positions = {
        name: quantile_position_sql(fraction, "_total")
        for name, fraction in fractions.items()
    }
    bucket_keys = [*by, "_bucket"]
    values = rows.filter(all_not_null(VALUE)).select(
        *by, VALUE, log_bucket(VALUE, BUCKETS_PER_DOUBLING).alias("_bucket")
    )
    histogram = values.groupBy(*bucket_keys).agg(
        count("*").alias("_size"),
        F.min(VALUE).alias("_low"),
        F.max(VALUE).alias("_high"),
    )
    if pool:
        histogram = (
            histogram.withColumn(pool, explode(array(lit(None), pool)))
            .repartition(*by)
            .groupBy(*bucket_keys)
            .agg(*map(expr, ["sum(_size) _size", "min(_low) _low", "max(_high) _high"]))
        )
    target_buckets = checkpoint(_find_target_buckets(histogram, by, positions.values()))
    ranked = _rank_within_buckets(values, target_buckets, bucket_keys, pool)
    bracket_exprs = [
        expr(f"""named_struct(
                'below', min({VALUE}) FILTER (WHERE _before + running > floor({position})),
                'above', min({VALUE}) FILTER (WHERE _before + running > ceil({position})),
                'weight', double({position} % 1))""").alias(name)
        for name, position in positions.items()
    ]
    return ranked.groupBy(*by, "_total").agg(*bracket_exprs).drop("_total")


def _find_target_buckets(
    histogram: DataFrame, by: Sequence[str], positions: Iterable[str]
) -> DataFrame:
    """Return buckets containing a target rank, with row offset ``_before`` and group ``_total``."""
    with_offsets = histogram.withColumns(
        {
            "_before": F.sum("_size").over(so_far(by, "_bucket")) - col("_size"),
            "_total": F.sum("_size").over(Window.partitionBy(*by)),
        }
    )
    predicates = [
        f"(ceil({pos}) >= _before AND floor({pos}) < _before + _size)"
        for pos in positions
    ]
    return with_offsets.filter(" OR ".join(predicates))


def _rank_within_buckets(
    values: DataFrame, buckets: DataFrame, bucket_keys: Sequence[str], pool: str | None
) -> DataFrame:
    """Return each bucket's distinct values with their cumulative row count in ``running``."""
    lookup = broadcast_if_small(buckets, stored=True)
    if pool:
        join_keys = [key for key in bucket_keys if key != pool]
        matched = join_null_safe(
            values.withColumnRenamed(pool, "_own"), lookup, join_keys
        )
        matched = matched.filter(f"{pool} IS NULL OR {pool} = _own")
    else:
        matched = join_null_safe(values, lookup, bucket_keys)
    value_counts = matched.groupBy(*bucket_keys, "_before", "_total", VALUE).count()
    oversized_buckets = buckets.filter(
        f"_low < _high AND _size > {ordering.SLICE_ROWS}"
    )
    if oversized_buckets.isEmpty():
        # Partition by group so the final per-group aggregation needs no further shuffle.
        partitioned = value_counts.repartition(*bucket_keys[:-1] or bucket_keys)
        return partitioned.withColumn(
            "running", F.sum("count").over(so_far(bucket_keys, VALUE))
        )
    return with_running_total(value_counts, bucket_keys, [VALUE], "count")


def interpolate(
    statistic_col: str, clip_bounds: tuple[Column, Column] | None = None
) -> Column:
    """Linearly interpolate a quantile from an ``order_statistics`` struct.

    Clipping preserves order, so passing ``clip_bounds`` gives the quantile of the clipped values
    without rescanning the group.
    """
    below = col(f"{statistic_col}.below")
    above = col(f"{statistic_col}.above")
    if clip_bounds:
        below = clip(below, *clip_bounds)
        above = clip(above, *clip_bounds)
    return below + (above - below) * col(f"{statistic_col}.weight")


def exact_quantiles(
    rows: DataFrame, by: Sequence[str], fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row per group, with one column for each named quantile."""
    statistics = order_statistics(rows, by, fractions)
    return statistics.select(
        *by, *[interpolate(name).alias(name) for name in fractions]
    )
