"""Row numbers and running totals for groups of any size.

A window function processes an entire group in one task. This module sorts with Spark's range
partitioning instead and splits each sorted partition into slices of bounded size, so the
group-level window processes only one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from liftledger.scaling import broadcast_if_small, checkpoint, join_null_safe

SLICE = "_slice"
# Maximum number of rows per group that a single task sorts or buffers.
SLICE_ROWS = 250_000


def so_far(by: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return a cumulative window (first row through current row) for groups of bounded size."""
    window = Window.partitionBy(*by).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sort_into_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort a DataFrame and add ``_row`` and ``_slice`` IDs, both monotonic in the sort order.

    ``_row`` is consecutive within a slice. A retried task produces the same slices, except for the
    order of tied rows. Slice boundaries may differ between evaluations, so checkpoint the result if
    it has more than one consumer.
    """
    numbered = df.orderBy(*order).withColumn("_row", monotonically_increasing_id())
    return numbered.withColumn(SLICE, expr(f"_row div {SLICE_ROWS}"))


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``by`` is empty."""
    sliced = checkpoint(sort_into_slices(df, [*by, *order]))
    slice_sizes = sliced.groupBy(*by, SLICE).agg(
        count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    last_row_number = F.sum("_size").over(so_far(by, SLICE))
    offsets = slice_sizes.select(
        *by, SLICE, (last_row_number - col("_last_row")).alias("_shift")
    )
    joined = join_null_safe(sliced, broadcast_if_small(offsets), [*by, SLICE])
    return joined.select(*df.columns, expr("_row + _shift").alias(name))


def with_running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], amount: str
) -> DataFrame:
    """Add each group's cumulative sum (``running``) and total (``overall``) of ``amount``."""
    sliced = checkpoint(sort_into_slices(df, [*by, *order]))
    slice_sums = sliced.groupBy(*by, SLICE).agg(F.sum(amount).alias("_sum"))
    offsets = slice_sums.select(
        *by,
        SLICE,
        (F.sum("_sum").over(so_far(by, SLICE)) - col("_sum")).alias("_earlier"),
        F.sum("_sum").over(Window.partitionBy(*by)).alias("overall"),
    )
    running_total = col("_earlier") + F.sum(amount).over(so_far([*by, SLICE], "_row"))
    joined = join_null_safe(sliced, offsets, [*by, SLICE])
    return joined.select(*df.columns, running_total.alias("running"), "overall")
