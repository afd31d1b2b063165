"""Shuffle packed record batches (cells) from chunks to shards and back, with bounded fan-out.

With millions of shards, each per-shard cell would hold a single record. Above ``FAN_OUT`` shards, a
sender therefore packs one cell per *span* (a range of shards). A relay merges several senders'
cells for one span, about one shard's worth of data, and repartitions them into narrower spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftledger.llm.arrays import mix64, run_start_mask

# Maximum number of destination shards or spans per sender.
FAN_OUT = 1 << 14

# A cell with a non-null "home" holds chunk metadata and stays on its shard until the return shuffle.
CELLS = "shard long, chunk long, entries binary, home binary"
_CELL_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "chunk": pa.int64(),
        "entries": pa.binary(),
        "home": pa.binary(),
    }
)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for a shuffle to ``shards`` shards, with one relay level per ``spans`` entry."""

    shards: int
    spans: tuple[int, ...]

    @classmethod
    def to(cls, shards: int) -> ShuffleRoute:
        """Build the route with the fewest relay levels for the given shard count."""
        hops = 1
        while FAN_OUT**hops < shards:
            hops += 1
        fan_out = min(math.ceil(shards ** (1 / hops)), FAN_OUT)
        return cls(shards, tuple(fan_out**level for level in range(hops - 1, 0, -1)))

    def home_of(self, chunks: np.ndarray) -> np.ndarray:
        """Hash each chunk id to its home shard."""
        return (mix64(chunks) % self.shards).astype(np.int64)

    def outward(
        self, chunk: int, records: np.ndarray, shards: np.ndarray
    ) -> list[tuple]:
        """Pack a chunk's records into outbound cells. Records must be sorted by ``shards``."""
        if not self.spans:
            return [
                (shard, chunk, payload, None)
                for shard, payload in _pack_cells(shards, records)
            ]
        source_shard = self.home_of(np.array([chunk]))[0]
        return _pack_for_relay(
            _add_routing_fields(records, shards, chunk), source_shard, self.spans[0]
        )

    def arrived(
        self, cells: pa.Table, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the cells a shard received. Return the records and the source chunk of each."""
        records, counts = unpack_cells(
            cells, _routed_dtype(dtype) if self.spans else dtype
        )
        senders = (
            records["chunk"]
            if self.spans
            else np.repeat(cells["chunk"].to_numpy(), counts)
        )
        return records, senders

    def homeward(
        self, shard: int, records: np.ndarray, chunks: np.ndarray
    ) -> list[tuple]:
        """Pack a shard's results for the return shuffle. Results must be in input arrival order."""
        if not self.spans:
            return _pack_by_chunk(records, chunks)
        return _pack_for_relay(
            _add_routing_fields(records, self.home_of(chunks), chunks),
            shard,
            self.spans[0],
        )

    def relayed(
        self, cells_df: DataFrame, dtype: np.dtype, homeward: bool = False
    ) -> DataFrame:
        """Run all relay levels until each cell targets one shard, or one chunk if ``homeward``."""

        def apply_relay_level(cells_df: DataFrame, span: int) -> DataFrame:
            def repack_cells(cells: pa.Table) -> pa.Table:
                records, _ = unpack_cells(cells, _routed_dtype(dtype))
                if span > 1 or not homeward:
                    return cells_to_table_with_metadata(
                        _pack_for_relay(records, cells["shard"][0].as_py(), span), cells
                    )
                records = records[np.argsort(records["chunk"])]
                return cells_to_table_with_metadata(
                    _pack_by_chunk(as_records(dtype, records), records["chunk"]), cells
                )

            return cells_df.groupBy("shard").applyInArrow(repack_cells, CELLS)

        for next_span in [*self.spans, 1][1:]:
            cells_df = apply_relay_level(cells_df, next_span)
        return cells_df


def as_records(
    dtype: np.dtype, fields: dict[str, np.ndarray] | np.ndarray
) -> np.ndarray:
    """Build a structured array of ``dtype``, copying fields by name."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def unpack_cells(cells: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, list[int]]:
    """Deserialize cells. Return all their records and the record count per cell."""
    width = dtype.itemsize
    payloads = cells["entries"].to_pylist()
    raw = [
        np.frombuffer(payload, np.uint8).reshape(width, -1).T for payload in payloads
    ]
    return np.ascontiguousarray(np.concatenate(raw)).view(dtype).ravel(), [
        *map(len, raw)
    ]


def cells_to_table(cells: list[tuple]) -> pa.Table:
    """Convert cells to an Arrow table."""
    rows = [dict(zip(_CELL_SCHEMA.names, cell)) for cell in cells]
    return pa.Table.from_pylist(rows, _CELL_SCHEMA)


def cells_to_table_with_metadata(cells: list[tuple], input_cells: pa.Table) -> pa.Table:
    """Convert cells to an Arrow table and append the chunk metadata from ``input_cells``."""
    metadata_cells = input_cells.filter(input_cells["home"].is_valid()).cast(
        _CELL_SCHEMA
    )
    return pa.concat_tables([cells_to_table(cells), metadata_cells])


def _routed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([*dtype.descr, ("to", "u4"), ("chunk", "i8")])


def _add_routing_fields(
    records: np.ndarray, to: np.ndarray, chunks: np.ndarray | int
) -> np.ndarray:
    fields = {name: records[name] for name in records.dtype.names}
    return as_records(
        _routed_dtype(records.dtype), {**fields, "to": to, "chunk": chunks}
    )


def _pack_for_relay(records: np.ndarray, source_shard: int, span: int) -> list[tuple]:
    """Pack one cell per target span. A span has one relay per shard; ``source_shard`` picks one."""
    relay_ids = records["to"].astype(np.int64) // span * span + source_shard % span
    order = np.argsort(relay_ids, kind="stable")
    return [
        (relay_id, 0, payload, None)
        for relay_id, payload in _pack_cells(relay_ids[order], records[order])
    ]


def _pack_by_chunk(records: np.ndarray, chunks: np.ndarray) -> list[tuple]:
    return [
        (0, chunk, payload, None) for chunk, payload in _pack_cells(chunks, records)
    ]


def _pack_cells(
    targets: np.ndarray, records: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Serialize each run of records with the same target, transposing bytes to aid compression."""
    raw = records.view(np.uint8).reshape(-1, records.itemsize)
    boundaries = [*np.flatnonzero(run_start_mask(targets)).tolist(), len(targets)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield int(targets[start]), raw[start:end].tobytes("F")
