"""Merge-on-read Parquet tables that ingest each numbered batch exactly once.

Write cost scales with the batch, which is never merged into the stored rows in place. Its partial
aggregates are appended as a *part*, and parts are merged on read. To limit their number, a part is
compacted once the combined size of the smaller parts far exceeds its own. Each row is therefore
written a logarithmic number of times, and a small batch does not rewrite a large table.

    <table>/part=<batch>_<random>/[<day column>=<date>/]      _batches/<n>.json lists the live parts
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from liftledger.session import run_concurrently
from liftledger.sources.files import (
    CommitLog,
    ScratchFolder,
    list_child_names,
    folder_size_bytes,
)
from liftledger.sources.partitions import (
    read_partitions,
    write_partitions,
    write_snapshot,
)
from liftledger.sources.schemas import Schema

# A part is compacted with all smaller parts once their total size reaches this multiple of its own.
COMPACTION_RATIO = 3

# Reduces partial aggregates to one row per key. Must preserve the schema and be order-independent.
MergeFn = Callable[[DataFrame], DataFrame]
# Part names by date partition. Unpartitioned tables use the key "".
Parts = dict[str, list[str]]


def make_merge_fn(key_cols: Sequence[str], agg_exprs: Sequence[Column]) -> MergeFn:
    """Build a merge function that groups by ``key_cols`` and applies ``agg_exprs``."""
    return lambda df: df.groupBy(*key_cols).agg(*agg_exprs)


class MergeStore:
    """The tables of one job. Each batch is committed atomically across all of them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._journal = CommitLog(spark, f"{path}/_batches")
        self._written: list[ScratchFolder] = []
        self._expiring: list[ScratchFolder] = []
        if (entry := self._journal.read()) and "tables" not in entry:
            raise ValueError(
                f"{path} was written in an earlier format; start from a new folder"
            )

    def last_batch(self) -> int | None:
        """Return the ID of the latest merged batch, or None for a new store."""
        return self._journal.read().get("batch")

    def has_merged(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been merged."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def merges(self) -> int:
        """Return the number of merged batches."""
        return self._journal.read().get("merges", 0)

    def has_table(self, table: MergeTable) -> bool:
        """Return whether the table has been included in any merge."""
        return table.name in self._tables()

    def merge(
        self,
        batch_id: int,
        appends: Mapping[MergeTable, DataFrame],
        overwrites: Mapping[MergeTable, DataFrame] | None = None,
    ) -> None:
        """Commit a batch of pre-aggregated ``appends`` and full ``overwrites`` of small tables.

        An interrupted merge leaves the previous state readable, and a replayed batch is skipped.
        """
        if self.has_merged(batch_id):
            return

        def write_table(table: MergeTable) -> Parts:
            if table in appends:
                return table.extended(appends[table], batch_id)
            return table.written(overwrites[table], batch_id)

        self.commit(
            batch_id,
            run_concurrently(self.spark, write_table, [*appends, *(overwrites or {})]),
        )
        self._clear_own_parts()

    def superseded(self) -> list[str]:
        """List the part folders that no table references, assuming no merge is in progress.

        A running job only cleans up the parts that it wrote itself.
        """
        table_paths = [f"{self.path}/{name}" for name in self._tables()]
        part_paths = {
            f"{path}/{part}"
            for path in table_paths
            for part in list_child_names(self.spark, path)
        }
        return sorted(part_paths - self._live())

    def parts(self, table: MergeTable) -> Parts:
        """Return the table's live parts."""
        return self._tables().get(table.name, {})

    def new_part(self, table: MergeTable, batch_id: int) -> ScratchFolder:
        """Create a part folder. Its rows become visible once a ``commit`` references it."""
        folder = ScratchFolder(self.spark, table.path, f"part={batch_id}_")
        self._written.append(folder)
        return folder

    def commit(self, batch_id: int, updates: Mapping[MergeTable, Parts]) -> None:
        """Commit the given parts as the current contents of their tables."""
        tables = self._tables() | {
            table.name: parts for table, parts in updates.items()
        }
        merge_count = self.merges() + (not self.has_merged(batch_id))
        self._journal.commit(
            {"batch": batch_id, "merges": merge_count, "tables": tables}
        )

    def _tables(self) -> dict[str, Parts]:
        return self._journal.read().get("tables", {})

    def _live(self) -> set[str]:
        return {
            f"{self.path}/{table}/{name}"
            for table, parts in self._tables().items()
            for names in parts.values()
            for name in names
        }

    def _clear_own_parts(self) -> None:
        """Delete this job's superseded parts, retaining each one more merge for in-flight readers."""
        for folder in self._expiring:
            folder.remove()
        live_paths = self._live()
        self._expiring = [
            folder for folder in self._written if folder.path not in live_paths
        ]
        self._written = [
            folder for folder in self._written if folder.path in live_paths
        ]


@dataclass(frozen=True, eq=False)
class MergeTable:
    """A table in a ``MergeStore``, optionally partitioned by a non-null ``day`` column.

    A table that every batch overwrites needs no merge function (``fold``). A DataFrame read from a
    table stays valid until the second merge after the read.
    """

    store: MergeStore
    name: str
    schema: Schema
    fold: MergeFn | None = None
    day: str | None = None

    @property
    def path(self) -> str:
        """The folder containing the table's parts."""
        return f"{self.store.path}/{self.name}"

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return one merged row per key. Partitions with a single part need no shuffle."""
        parts = self._chosen(days)
        to_merge = {day: names for day, names in parts.items() if len(names) > 1}
        df = self._scan(
            {day: names for day, names in parts.items() if day not in to_merge}
        )
        return df.unionByName(self.fold(self._scan(to_merge))) if to_merge else df

    def partials(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the partial aggregates as stored, so they can be filtered before merging."""
        return self._scan(self._chosen(days))

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the partial aggregates in the parts written by a batch."""
        parts = self._chosen().items()
        return self._scan(
            {
                day: [n for n in names if _parse_batch_id(n) == batch_id]
                for day, names in parts
            }
        )

    def batches(self) -> dict[date, list[int]]:
        """Map each non-empty date partition to the batch IDs of its parts."""
        parts = self.store.parts(self).items()
        return {
            date.fromisoformat(day): [*map(_parse_batch_id, names)]
            for day, names in parts
        }

    def settle(self, days: Iterable[date] | None = None) -> None:
        """Compact the given date partitions (all by default) so their files hold one row per key."""
        if to_compact := {
            day: names for day, names in self._chosen(days).items() if len(names) > 1
        }:
            batch_id = self.store.last_batch()
            self.store.commit(
                batch_id, {self: self._folded(self._chosen(), to_compact, batch_id)}
            )

    def written(self, df: DataFrame, batch_id: int) -> Parts:
        """Write ``df`` as a new part, and return the part name under each partition it covers."""
        folder = self.store.new_part(self, batch_id)
        df = df.select(*self.schema)
        if not self.day:
            write_snapshot(df, folder.path, "parquet")
            return {"": [folder.name]}
        write_partitions(df, folder.path, [self.day], whole=True)
        partition_specs = [
            name.partition("=")
            for name in list_child_names(self.store.spark, folder.path)
        ]
        if not (
            days := [day for column, _, day in partition_specs if column == self.day]
        ):
            folder.remove()
        return {day: [folder.name] for day in days}

    def extended(self, df: DataFrame, batch_id: int) -> Parts:
        """Append ``df`` as a new part, compact any eligible parts, and return all parts."""
        parts, new_parts = self._chosen(), self.written(df, batch_id)
        parts |= {day: parts.get(day, []) + names for day, names in new_parts.items()}
        to_compact = {
            day: names
            for day in new_parts
            if (names := self._outweighed(day, parts[day]))
        }
        return self._folded(parts, to_compact, batch_id) if to_compact else parts

    def _outweighed(self, day: str, names: list[str]) -> list[str]:
        if len(names) <= COMPACTION_RATIO:
            return []
        spark = self.store.spark
        part_sizes = sorted(
            (folder_size_bytes(spark, f"{self.path}/{self._folder(day, n)}"), n)
            for n in names
        )
        while (
            part_sizes
            and sum(size for size, _ in part_sizes[:-1])
            < COMPACTION_RATIO * part_sizes[-1][0]
        ):
            part_sizes.pop()
        return [name for _, name in part_sizes]

    def _folded(self, parts: Parts, to_compact: Parts, batch_id: int) -> Parts:
        compacted = self.written(self.fold(self._scan(to_compact)), batch_id)
        return {
            day: [name for name in names if name not in to_compact.get(day, ())]
            + compacted.get(day, [])
            for day, names in parts.items()
        }

    def _chosen(self, days: Iterable[date] | None = None) -> Parts:
        parts = self.store.parts(self)
        return (
            parts
            if days is None
            else {d: parts[d] for d in map(str, days) if d in parts}
        )

    def _folder(self, day: str, name: str) -> str:
        return f"{name}/{self.day}={day}" if self.day else name

    def _scan(self, parts: Parts) -> DataFrame:
        folders = [
            self._folder(day, name) for day, names in parts.items() for name in names
        ]
        return read_partitions(self.store.spark, self.path, self.schema, folders)


def _parse_batch_id(name: str) -> int:
    return int(name.removeprefix("part=").partition("_")[0])
