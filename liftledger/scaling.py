"""Checkpoint, broadcast and join utilities for large, skewed datasets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from liftledger.columns import DAY, USER
from liftledger.session import new_run_folder, session_setting, get_shared_folder
from liftledger.sources.files import ScratchFolder

# Size limits for broadcasting a table.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 1024 * 1024
# A join key with more rows than this is considered hot and is split across multiple tasks.
HOT_KEY_ROWS = 100_000
# Hot keys are detected by sampling; a key at the threshold yields about this many sampled rows.
_HOT_KEY_SAMPLE = 100

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_steps: ContextVar[CheckpointScope | None] = ContextVar("steps", default=None)


class CheckpointScope:
    """Tracks the checkpoint folders created by ``written_copy`` within a block, oldest first."""

    def __init__(self) -> None:
        self.folders: list[ScratchFolder] = []

    def release(self, keep: int = 0) -> None:
        """Delete all but the latest ``keep`` checkpoints, invalidating dependent DataFrames."""
        while len(self.folders) > keep:
            self.folders.pop(0).remove()


@contextmanager
def recorded_steps() -> Iterator[CheckpointScope]:
    """Track a block's Parquet checkpoints, written in this thread or via ``run_concurrently``."""
    scope = CheckpointScope()
    token = _steps.set(scope)
    try:
        yield scope
    finally:
        _steps.reset(token)


@contextmanager
def releasing_steps() -> Iterator[CheckpointScope]:
    """Delete a block's Parquet checkpoints on exit, even if it raises.

    Write out any results before leaving the block.
    """
    with recorded_steps() as scope:
        try:
            yield scope
        finally:
            scope.release()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written_copy(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame by writing it to Parquet and reading it back, for iterative joins.

    A regular checkpoint inherits its plan's size estimate, which a self-join would square on every
    iteration. Parquet is also smaller, and Spark frees the upstream shuffle files after the write.
    """
    spark = frame.sparkSession
    path = new_run_folder(spark, "step")
    if scope := _steps.get():
        folder = ScratchFolder(spark, path.rpartition("/")[0], "step-")
        scope.folders.append(folder)
        path = f"{folder.path}/rows"
    with session_setting(spark, _DROP_SHUFFLE_FILES, "true"):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def fits_broadcast(rows: int, size: int) -> bool:
    """Return whether the row count and size in bytes are within the broadcast limits."""
    return rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame, stored: bool = False) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise joins shuffle as usual.

    Broadcasting per-experiment metrics avoids shuffling user rows on a few highly skewed keys.
    The DataFrame is checkpointed first unless ``stored`` marks it as materialized and cheap to read.
    """
    if not stored:
        frame = checkpoint(frame)
    return broadcast(frame) if fits_broadcast(*_measure_size(frame)) else frame


def _measure_size(frame: DataFrame) -> tuple[int, int]:
    """Return the row count and JSON-serialized size in bytes.

    Runs in a single task to avoid a shuffle and stops once the broadcast row limit is exceeded.
    """
    limited_df = frame.coalesce(1).limit(BROADCAST_ROWS + 1)
    row_count, size_bytes = limited_df.selectExpr(
        "count(*)", "sum(octet_length(to_json(struct(*))))"
    ).first()
    return row_count, size_bytes or 0


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Use only for plan selection."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def distinct_values(frame: DataFrame, column: Column | str) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as a date."""
    return sorted(row[0] for row in frame.select(column).distinct().dropna().collect())


def aggregate_by_user_day(events: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    """Aggregate events to one row per day and user.

    Min/max over strings or structs forces a sort-based aggregation, which is 25% faster with the
    user as the first grouping key.
    """
    daily_df = events.groupBy(USER, DAY).agg(*agg_exprs)
    return daily_df.select(DAY, *[name for name in daily_df.columns if name != DAY])


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def repeat_rows(frame: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in two stages to bound memory usage."""
    chunk_size = HOT_KEY_ROWS
    return (
        frame.withColumn(
            "_done", expr(f"explode(sequence(0, {count_col} - 1, {chunk_size}))")
        )
        .withColumn(
            "_copy",
            expr(f"explode(sequence(1, least({count_col} - _done, {chunk_size})))"),
        )
        .drop(count_col, "_done", "_copy")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to a large ``lookup`` with one row per key, salting hot keys to handle skew.

    Hot keys, including null, are salted by input partition ID, and only their lookup rows are
    replicated. Salting does not affect the result.
    """
    fraction = min(_HOT_KEY_SAMPLE / HOT_KEY_ROWS, 1.0)
    hot_keys = checkpoint(
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / fraction / HOT_KEY_ROWS).alias("_shards"))
        .filter("_shards > 1")
        .coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    )
    hot_key_count, size_bytes = _measure_size(hot_keys)
    if not hot_key_count:
        return rows.join(lookup, list(keys), how)
    if fits_broadcast(hot_key_count, size_bytes):
        hot_keys = broadcast(hot_keys)

    def add_salt(frame: DataFrame, salt_expr: str) -> DataFrame:
        with_shards = join_null_safe(frame, hot_keys, keys, "left").fillna(
            {"_shards": 1}
        )
        return with_shards.withColumn("_salt", expr(salt_expr)).drop("_shards")

    left = add_salt(
        rows.withColumn("_origin", spark_partition_id()), "_origin % _shards"
    )
    right = add_salt(lookup, "explode(sequence(0, _shards - 1))")
    return left.join(right, [*keys, "_salt"], how).drop("_origin", "_salt")


def shard_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_shard`` column that distributes hot keys across tasks and is null for other keys.

    Identical rows hash to the same shard. Null keys are treated like any other key.
    """
    fraction = min(_HOT_KEY_SAMPLE / HOT_KEY_ROWS, 1.0)
    hot_keys = checkpoint(
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / fraction / HOT_KEY_ROWS).alias("_shards"))
        .filter("_shards > 1")
    )
    if hot_keys.isEmpty():
        return rows.withColumn("_shard", lit(None).cast("bigint"))
    with_shards = join_null_safe(
        rows, broadcast_if_small(hot_keys, stored=True), keys, "left"
    )
    shard = pmod(xxhash64(*rows.columns), col("_shards"))
    return with_shards.withColumn("_shard", shard).drop("_shards")
