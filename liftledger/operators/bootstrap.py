"""Bootstrap confidence intervals for ARPU differences, without assuming the mean is normal.

Resampling rows would copy the whole table once per replicate. Rows with nearly equal values are
interchangeable, so one scan reduces each variant to a fine-grained log-scale histogram, and
replicates are sampled from that. Each bucket stores its mean and variance, so the replicates
preserve the variant's mean and variance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, rint, try_divide

from liftledger.columns import EXPERIMENT, VALUE, VARIANT_KEYS
from liftledger.functions.scalars import log_bucket, log_bucket_start
from liftledger.operators.arms import with_baseline
from liftledger.scaling import checkpoint
from liftledger.tasks.resampling import bootstrap_difference_intervals

# Values in one bucket differ by at most 1.1 percent.
BUCKETS_PER_DOUBLING = 64
# Offsets within a bucket are quantized to this step, so their sums do not depend on row order.
RESOLUTION = 2.0**-22
# With fewer rows in either variant, percentile intervals are too unreliable to report.
MIN_ROWS = 30


def _build_histograms(df: DataFrame) -> DataFrame:
    """Compute the row count ``n``, ``total``, ``mean`` and ``variance`` per variant and bucket."""
    bucket_start = log_bucket_start("bucket", BUCKETS_PER_DOUBLING)
    offset = rint((try_divide(VALUE, bucket_start) - 1) / RESOLUTION)
    bucket_stats = (
        df.withColumn("bucket", log_bucket(VALUE, BUCKETS_PER_DOUBLING))
        .withColumn("offset", offset)
        .groupBy(*VARIANT_KEYS, "bucket")
        .agg(
            count("*").alias("n"),
            F.sum(VALUE).alias("total"),
            expr(f"if(min({VALUE}) = max({VALUE}), min({VALUE}), NULL) AS only_value"),
            (avg("offset") * RESOLUTION).alias("shift"),
            (expr("avg(offset * offset)") * RESOLUTION**2).alias("square"),
        )
    )
    return bucket_stats.withColumn("start", bucket_start).selectExpr(
        *VARIANT_KEYS,
        "bucket",
        "n",
        "total",
        "coalesce(only_value, start * (1 + shift)) AS mean",
        "if(only_value IS NULL, start * start * abs(square - shift * shift), 0) AS variance",
    )


def bootstrap_arpu_interval(
    df: DataFrame,
    confidence_level: float = 0.95,
    num_replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute each treatment's mean ``value`` minus the baseline's, with a confidence interval.

    Uses the percentile bootstrap. The same rows and seed give the same interval in any row order.
    """
    if not 0 < confidence_level < 1:
        raise ValueError(f"level must lie between 0 and 1, not {confidence_level}")
    histograms = checkpoint(_build_histograms(df))
    # Histograms are tiny but expensive to resample, so Spark must not coalesce them into one task.
    repartitioned = histograms.repartition(
        df.sparkSession.sparkContext.defaultParallelism, EXPERIMENT
    )
    intervals = repartitioned.groupBy(EXPERIMENT).applyInPandas(
        lambda buckets: bootstrap_difference_intervals(
            buckets, confidence_level, num_replicates, seed
        ),
        "experiment_number bigint, experiment_group bigint, lower_limit double, upper_limit double",
    )
    variant_stats = histograms.groupBy(*VARIANT_KEYS).agg(
        expr("struct(sum(n) AS n, sum(total) / sum(n) AS mean) AS own")
    )
    has_min_rows = f"least(own.n, baseline.n) >= {MIN_ROWS}"
    return (
        with_baseline(variant_stats, "own")
        .join(intervals, VARIANT_KEYS)
        .selectExpr(
            *VARIANT_KEYS,
            "baseline.n AS n_baseline",
            "own.n AS n_variant",
            "own.mean - baseline.mean AS difference",
            f"if({has_min_rows}, lower_limit, NULL) AS lower_limit",
            f"if({has_min_rows}, upper_limit, NULL) AS upper_limit",
        )
    )
