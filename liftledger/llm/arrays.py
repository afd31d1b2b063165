"""NumPy and Arrow idioms that the operators use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed odd 64-bit numbers that look random."""
    return mix64(np.arange(count)) | 1


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Spell out the ranges ``start .. start + count - 1``: whose range, and which value."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (starts - np.cumsum(counts) + counts)[owners],
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, given in order of start, as spans that do not touch."""
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from the row before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose weights exceed ``limit`` by their last row at most."""
    before = np.cumsum(weights, dtype=np.int64) - weights
    cuts = [*np.flatnonzero(run_start_mask(before // limit)).tolist(), len(weights)]
    return map(slice, cuts, cuts[1:])


def slice_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Cut strings or binaries into runs of about ``limit`` bytes."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a string or binary column has about ``limit`` bytes in each."""
    for batch in batches:
        for rows in slice_by_bytes(batch[column], limit):
            yield batch[rows]


def binary_to_matrix(
    cells: pa.Array | pa.ChunkedArray, dtype: type | str
) -> np.ndarray:
    """One or more binary cells of equal length, as the rows of a matrix."""
    return np.frombuffer(b"".join(cells.to_pylist()), dtype).reshape(len(cells), -1)


def group_into_lists(
    owners: np.ndarray, **fields: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """The distinct values of sorted ``owners``, and the rows of each as a list of structs."""
    firsts = np.flatnonzero(run_start_mask(owners))
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return owners[firsts], pa.ListArray.from_arrays(
        np.append(firsts, len(owners)), structs
    )
