"""Helpers for starting a stream whose micro-batches are merged into a stored table.

After a restart, Spark replays an unfinished batch with the same batch ID, and a ``MergeStore``
merges each ID only once. Together these give exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from liftledger.scaling import checkpoint
from liftledger.session import session_setting
from liftledger.sources.merge_table import MergeTable

# Every batch publishes its changes immediately, so a no-data batch would have nothing to add.
_NO_EMPTY_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled", "false"


@dataclass(frozen=True)
class StreamJob:
    """A running ``query``, a function to ``read`` its current result, and its backing ``table``."""

    query: StreamingQuery
    read: Callable[..., DataFrame]
    table: MergeTable

    def result(self) -> DataFrame:
        """Wait for the stream to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()

    def final_result(self) -> DataFrame:
        """Wait for a final run to terminate, compact the table and return its result."""
        self.query.awaitTermination()
        self.table.settle()
        return self.read()


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` at an interval like ``"5 minutes"``, or else with ``availableNow``."""

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # State is saved as the batch is computed, so materialize it even if the merge is skipped.
        process_batch(checkpoint(batch_df), batch_id)

    writer = (
        stream.writeStream.foreachBatch(
            process_batch if mode == "append" else materialize_and_process
        )
        .outputMode(mode)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_setting(stream.sparkSession, *_NO_EMPTY_BATCHES_CONF):
        return writer.start()
