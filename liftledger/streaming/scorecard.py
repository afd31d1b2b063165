"""A scorecard updated incrementally from a stream of cohort report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftledger.columns import ARM, EXPERIMENT, VALUE, VARIANT_KEYS
from liftledger.operators.arms import with_baseline_lift
from liftledger.operators.metrics import select_metric
from liftledger.operators.moments import SAMPLE, sample_stddev, aggregate_moments
from liftledger.operators.welch import compare_arms
from liftledger.sources.merge_table import MergeStore, MergeTable
from liftledger.streaming.jobs import StreamJob, start_stream

SCORECARD_SCHEMA = {
    EXPERIMENT: "bigint",
    ARM: "bigint",
    "n": "bigint",
    "arpu": "double",
    "std_dev": "double",
    "lift_pct": "double",
    "p_value": "double",
}


def stream_scorecard(
    totals: DataFrame, root: str, metric: str = "total", every: str | None = None
) -> StreamJob:
    """Overwrite the stored ARPU, lift and Welch p-value after each batch, using per-arm moments."""
    store = MergeStore(totals.sparkSession, f"{root}/scorecard")
    table = MergeTable(store, "arms", SCORECARD_SCHEMA)
    arm_moments = (
        select_metric(totals, metric)
        .groupBy(*VARIANT_KEYS)
        .agg(aggregate_moments(VALUE).alias(SAMPLE))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        mean = col(f"{SAMPLE}.mean").alias("arpu")
        std_dev = sample_stddev(SAMPLE).alias("std_dev")
        arm_stats = batch_df.select("*", f"{SAMPLE}.n", mean, std_dev)
        store.merge(batch_id, {}, {table: compare_arms(with_baseline_lift(arm_stats))})

    query = start_stream(arm_moments, process_batch, root, every, "complete")
    return StreamJob(query, table.read, table)
