"""Find duplicate hashes in a corpus and the first occurrence of each.

Grouping and joining back with one row per hash would shuffle many times the corpus size. Instead,
each input chunk sends one packed cell to each hash shard and gets responses for duplicates only.
Hashes are deduplicated per chunk, so a hot key (say, in a third of all documents) does not overload
its shard. At very high shard counts, cells are routed through relays; see ``cells``.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from liftledger.llm.arrays import run_start_mask
from liftledger.llm.cells import (
    CELLS,
    ShuffleRoute,
    as_records,
    cells_to_table,
    unpack_cells,
    cells_to_table_with_metadata,
)

# Target number of hashes held in memory per shard.
SHARD_ENTRIES = 1_000_000


class OccurrenceChunk(NamedTuple):
    """Hash occurrences from a size-bounded chunk of input."""

    hashes: np.ndarray
    # Per-occurrence fields: "place" (a position unique within the chunk), "check" and rank fields.
    fields: dict[str, np.ndarray]
    # Metadata the report callback needs to map positions back to rows.
    notes: Any


@dataclass(frozen=True)
class SharedHashSearch:
    """Distributed search for duplicate hashes.

    Two occurrences match if they have the same shard, 32 additional hash bits and, if configured,
    ``check`` field of the given NumPy dtype. The first occurrence has the lowest ``rank``.
    """

    scan: Callable[[Iterable[pa.RecordBatch]], Iterator[OccurrenceChunk]]
    rank: dict[str, str]
    # Called with a chunk's metadata, sorted duplicate positions and the first occurrence of each.
    report: Callable[[Any, np.ndarray, np.ndarray], pa.Table]
    schema: str
    check: str | None = None
    # Predicate on first occurrences that selects which hashes to report. Defaults to all.
    wanted: Callable[[np.ndarray], np.ndarray] | None = None

    def run(self, rows: DataFrame, n_expected: int) -> DataFrame:
        """Search ``rows``, which have a ``row`` key and about ``n_expected`` total occurrences."""
        n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shards = max(
            math.ceil(n_expected / SHARD_ENTRIES),
            min(4 * n_tasks, n_expected // 2000),
            1,
        )
        route = ShuffleRoute.to(shards)
        # Sort so that chunking is deterministic across task retries.
        cells = rows.sortWithinPartitions("row").mapInArrow(
            lambda batches: self._scatter(batches, route), CELLS
        )
        by_shard = route.relayed(cells, self._entry_type).groupBy("shard")
        responses = by_shard.applyInArrow(
            lambda shard: self._answer(shard, route), CELLS
        )
        responses = route.relayed(responses, self._answer_type, homeward=True)
        return responses.groupBy("chunk").applyInArrow(
            lambda chunk: self._gather(chunk), self.schema
        )

    @property
    def _answer_type(self) -> np.dtype:
        return np.dtype([("place", "u4"), *self.rank.items()])

    @property
    def _entry_type(self) -> np.dtype:
        check_field = [("check", self.check)] if self.check else []
        return np.dtype([("key", "u4"), *check_field, *self._answer_type.descr])

    def _scatter(
        self, batches: Iterable[pa.RecordBatch], route: ShuffleRoute
    ) -> Iterator[pa.RecordBatch]:
        """Send each chunk's distinct hashes to their shards; local duplicates bypass the shards."""
        for chunk_id, chunk in enumerate(
            self.scan(batches), TaskContext.get().partitionId() << 24
        ):
            entries = as_records(
                self._entry_type, {**chunk.fields, "key": chunk.hashes}
            )
            order, dup_idx, first_idx = self._groups(chunk.hashes, entries)
            send_mask = np.ones(len(entries), bool)
            send_mask[dup_idx] = dup_idx == first_idx
            order = order[send_mask[order]]
            shard_ids = ((chunk.hashes[order] >> 32) * route.shards >> 32).astype(
                np.int64
            )
            cells = route.outward(chunk_id, entries[order], shard_ids)

            local_dups = entries["place"][dup_idx], as_records(
                self._answer_type, entries[first_idx]
            )
            destination = int(route.home_of(np.array([chunk_id]))[0])
            cells.append(
                (destination, chunk_id, b"", pickle.dumps((chunk.notes, *local_dups)))
            )
            yield from cells_to_table(cells).to_batches()

    def _answer(self, shard: pa.Table, route: ShuffleRoute) -> pa.Table:
        """Send the first occurrence of each duplicate hash back to its source chunks."""
        entries, chunk_ids = route.arrived(shard, self._entry_type)
        _, dup_idx, first_idx = self._groups(
            entries["key"].astype(np.uint64) << 32, entries
        )
        order = np.argsort(dup_idx)
        if self.wanted:
            order = order[self.wanted(entries[first_idx[order]])]
        responses = as_records(self._answer_type, entries[first_idx[order]])
        responses["place"] = entries["place"][dup_idx[order]]
        cells = route.homeward(
            shard["shard"][0].as_py(), responses, chunk_ids[dup_idx[order]]
        )
        return cells_to_table_with_metadata(cells, shard)

    def _gather(self, chunk: pa.Table) -> pa.Table:
        """Propagate shard responses to a chunk's local duplicates and build its report."""
        metadata, positions, first_entries = pickle.loads(
            chunk["home"].drop_null()[0].as_py()
        )
        responses, _ = unpack_cells(chunk, self._answer_type)
        lookup = np.full(
            max(positions.max(initial=0), responses["place"].max(initial=0)) + 1, -1
        )
        lookup[responses["place"]] = np.arange(len(responses))
        response_idx = lookup[first_entries["place"]]
        local_idx = len(responses) + np.arange(len(positions))
        lookup[positions] = np.where(response_idx < 0, local_idx, response_idx)
        positions = np.flatnonzero(lookup >= 0)
        first_entries = np.concatenate([responses, first_entries])[lookup[positions]]
        selected = self.wanted(first_entries) if self.wanted else slice(None)
        return self.report(metadata, positions[selected], first_entries[selected])

    def _groups(
        self, hashes: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return indices for the hash sort order, the duplicates and their first occurrences."""
        # Pack the index into the low bits: a direct sort is several times faster than argsort.
        bits = len(hashes).bit_length()
        packed = np.sort(
            hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
        )
        order = (packed & (1 << bits) - 1).astype(np.int64)
        is_start = run_start_mask(packed >> bits)
        candidates = order[~(is_start & np.roll(is_start, -1))]

        group_keys = [hashes, *([entries["check"]] if self.check else [])]
        sort_keys = [*group_keys, *(entries[name] for name in self.rank)]
        candidates = candidates[
            np.lexsort([column[candidates] for column in reversed(sort_keys)])
        ]
        is_start = run_start_mask(*(column[candidates] for column in group_keys))
        is_dup = ~(is_start & np.roll(is_start, -1))
        return (
            order,
            candidates[is_dup],
            candidates[is_start][np.cumsum(is_start) - 1][is_dup],
        )
