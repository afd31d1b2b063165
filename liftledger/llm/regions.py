"""Cluster similar vectors into regions and compute per-region inner product bounds.

A region's envelope is the minimum and maximum of each segment statistic over its vectors. Choosing
whichever maximises a query's score gives an upper bound on its inner product with any of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from liftledger.llm.arrays import expand_ranges
from liftledger.llm.frames import share
from liftledger.scaling import written_copy

# Broadcast size limits: the number of regions and the total number of centroid components.
MAX_REGIONS, MAX_COMPONENTS = 1024, 1 << 19
# Vectors sampled per centroid. The centroids affect performance only, never the result.
SAMPLE_PER_REGION = 16
_ROUNDS, _STRIP = 5, 256


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows, columns = expand_ranges(0, vectors.value_lengths().to_numpy())
    in_bounds = columns < width
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so their inner product is the bound."""
    segments = vectors.reshape(
        len(vectors), vectors.shape[1] // segment_length, segment_length
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        segment_length
    )


@dataclass(frozen=True)
class Regions:
    """Centroid, vector count and envelope of each region for a given segment ``length``."""

    centres: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    length: int

    def most_promising(self, queries: pa.Array, k: int) -> pa.Array:
        """Return the region with the highest-scoring centroid for each query.

        Only regions with more than ``k`` vectors are eligible, falling back to the largest regions.
        """
        eligible = np.flatnonzero(self.sizes >= min(k + 1, self.sizes.max()))
        centroids = self.centres[eligible].T
        best = [
            (batch @ centroids).argmax(axis=1)
            for batch in _split_row_batches(self._matrix(queries))
        ]
        return pa.array(eligible[np.concatenate(best)], pa.int32())

    def within_reach(self, queries: pa.Array, thresholds: pa.Array) -> pa.Array:
        """For each query, return the non-empty regions whose upper bound meets its threshold."""
        max_norms = np.linalg.norm(np.maximum(-self.lows, self.highs), axis=1)
        candidate_masks = []
        for batch, batch_thresholds in zip(
            _split_row_batches(self._matrix(queries)),
            _split_row_batches(thresholds.to_numpy()),
        ):
            query_stats = segment_statistics(batch, self.length)
            bounds = (
                query_stats.clip(min=0) @ self.highs.T
                + query_stats.clip(max=0) @ self.lows.T
            )
            # Add a tolerance for floating-point rounding error in the bounds.
            bounds += 1e-9 * np.outer(np.linalg.norm(query_stats, axis=1), max_norms)
            candidate_masks.append(
                (bounds >= batch_thresholds[:, None]) & (self.sizes > 0)
            )
        query_idx, region_ids = np.nonzero(np.vstack(candidate_masks))
        offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
        return pa.ListArray.from_arrays(offsets, region_ids.astype(np.int32))

    def _matrix(self, queries: pa.Array) -> np.ndarray:
        return to_padded_matrix(queries, self.centres.shape[1])


def partition_into_regions(
    vectors: DataFrame,
    n_vectors: int,
    target_regions: int,
    max_dim: int,
    segment_length: int,
) -> tuple[DataFrame, Regions]:
    """Materialise vectors with their nearest-centroid ``region``. Requires ``n_vectors >= 1``."""
    width = math.ceil(max_dim / segment_length) * segment_length
    n_regions = max(min(target_regions, MAX_REGIONS, MAX_COMPONENTS // width), 1)
    row_hash = xxhash64("vec_id", "vector")
    n_samples = n_regions * SAMPLE_PER_REGION
    sample = (
        vectors.filter(pmod(row_hash, lit(n_vectors)) < n_samples)
        .orderBy(row_hash)
        .limit(n_samples)
    )
    centroids = _fit_centroids(
        to_padded_matrix(sample.toArrow()["vector"], width), n_regions
    )
    centroids_bc = share(vectors.sparkSession, centroids)

    def assign_region(batch: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroid(to_padded_matrix(batch, width), centroids_bc.value),
            pa.int32(),
        )

    clustered = written_copy(
        vectors.withColumn("region", arrow_udf(assign_region, "int")("vector"))
    )
    return clustered, Regions(
        centroids,
        *_compute_envelopes(clustered, n_regions, width, segment_length),
        segment_length,
    )


def _fit_centroids(sample: np.ndarray, n_regions: int) -> np.ndarray:
    """Run a few k-means iterations with farthest-first initialisation."""
    if not len(sample):
        return np.zeros((n_regions, sample.shape[1]))
    points, seed_idx = sample.astype(float), [0]
    sq_norms = (points**2).sum(axis=1)
    distances = np.inf
    while len(seed_idx) < n_regions:
        last = seed_idx[-1]
        distances = np.minimum(
            distances, sq_norms - 2 * (points @ points[last]) + sq_norms[last]
        )
        seed_idx.append(distances.argmax())
    centroids = points[seed_idx]
    for _ in range(_ROUNDS):
        region_ids = _nearest_centroid(points, centroids)
        for region in np.unique(region_ids):
            centroids[region] = points[region_ids == region].mean(axis=0)
    return centroids


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (batch @ centroids.T - half_sq_norms).argmax(axis=1)
            for batch in _split_row_batches(points)
        ]
    )


def _compute_envelopes(
    clustered: DataFrame, n_regions: int, width: int, segment_length: int
) -> tuple[np.ndarray, ...]:
    """Compute each region's size and its lower and upper envelope over all of its vectors."""
    shape = n_regions, 2 * width // segment_length

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(n_regions, int)
        lows = np.full(shape, np.inf)
        highs = np.full(shape, -np.inf)
        for batch in batches:
            region_ids = batch["region"].to_numpy()
            stats = segment_statistics(
                to_padded_matrix(batch["vector"], width), segment_length
            )
            sizes += np.bincount(region_ids, minlength=n_regions)
            np.minimum.at(lows, region_ids, stats)
            np.maximum.at(highs, region_ids, stats)
        idx = np.nonzero(lows <= highs)
        columns = [
            *map(np.ascontiguousarray, idx),
            sizes[idx[0]],
            lows[idx],
            highs[idx],
        ]
        yield pa.record_batch(columns, ["region", "statistic", "size", "low", "high"])

    schema = "region long, statistic long, size long, low double, high double"
    merged = clustered.mapInArrow(aggregate_partition, schema).groupBy(
        "region", "statistic"
    )
    merged = merged.agg(F.sum("size"), F.min("low"), F.max("high")).toArrow()
    region, statistic, size, low, high = (
        column.to_numpy() for column in merged.columns
    )
    sizes = np.zeros(n_regions, int)
    lows = np.zeros(shape)
    highs = np.zeros(shape)
    sizes[region], lows[region, statistic], highs[region, statistic] = size, low, high
    return sizes, lows, highs


def _split_row_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_STRIP, len(rows), _STRIP))
