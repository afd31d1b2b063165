"""Exact top-k maximum inner product search, pruned with per-segment vector statistics.

Split two vectors into segments of ``n`` components, with means m and standard deviations s. Their
squared distance is at least the sum of ``n * ((m - m')**2 + (s - s')**2)``. Because these
statistics preserve a vector's norm, this is equivalent to an upper bound on their inner product:
the sum of ``n * (m * m' + s * s')``. The bound tightens as segments get shorter, and only pairs
that pass it at every segment length are scored.

The coarsest pruning level is a region, a cluster of similar candidates. Each query first searches
one block of its most promising region and takes the k-th best score as its threshold (the ``bar``
column). It is then routed only to regions whose upper bound reaches that threshold, which is also
the initial threshold in each of their blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from liftledger.llm.arrays import expand_ranges, run_start_mask
from liftledger.llm.frames import share
from liftledger.llm.regions import (
    partition_into_regions,
    to_padded_matrix,
    segment_statistics,
)
from liftledger.scaling import salted_join, written_copy

# Target number of query and candidate vector components per task.
QUERY_BLOCK, CANDIDATE_BLOCK = 1 << 19, 1 << 19
# Batch sizes for computing bounds. Each candidate batch raises the thresholds for the next.
_QUERY_STRIP, _CANDIDATE_STRIP = 256, 256
# Region sizes are skewed, so the average region is sized to fill only part of a block.
_REGIONS_PER_BLOCK = 2
_TILE = ("region", "block", "share")
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component x to ``floor(scale * x)``; return null unless all are finite."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(scale * x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    segment_lengths: Sequence[int] = (16, 4, 2),
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, breaking ties by smaller id.

    Both DataFrames need a ``vec_id`` and an integer array ``vector``; other columns are ignored.
    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Candidates with the
    same id as the query are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores that overflow 64 bits are clamped to the long range. Candidate rows with the same id are
    ranked separately. Query rows with the same id share one ranking, and their identical vectors
    are deduplicated.

    Large regions, and the queries routed to a region, are hash-partitioned into blocks. Each task
    searches one candidate block for one query block. If the vectors form no clusters, every query
    is routed to every block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    if candidates.isEmpty():
        return candidates.selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score"
        )
    search = RegionSearch(queries, candidates, k, segment_lengths)
    seed_results = search.seeds()
    return _rank_top_k(
        seed_results.drop("rank").union(search.best_of(search.visits(seed_results))), k
    )


class RegionSearch:
    """The stages of a single top-k search. Requires at least one candidate.

    A *visit* is a row that routes a query (``vec_id``, ``vector`` and score threshold ``bar``) to
    one ``block`` of a ``region``.
    """

    def __init__(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        segment_lengths: Sequence[int],
    ) -> None:
        self.k, self.segment_lengths = k, segment_lengths
        max_length = greatest(F.max(F.size("vector")), lit(1))
        num_candidates, width = candidates.agg(F.count("*"), max_length).first()
        target_regions = _REGIONS_PER_BLOCK * num_candidates * width // CANDIDATE_BLOCK
        self.candidates, regions = partition_into_regions(
            candidates, num_candidates, target_regions, width, min(segment_lengths)
        )
        self.regions = shared_regions = share(candidates.sparkSession, regions)

        def find_home_region(vectors: pa.Array) -> pa.Array:
            return shared_regions.value.most_promising(vectors, k)

        home_region = arrow_udf(find_home_region, "int")("vector")
        queries = written_copy(queries.withColumn("home", home_region))
        self.width = max(width, queries.agg(max_length).first()[0])
        self.blocks = np.ceil(regions.sizes * self.width / CANDIDATE_BLOCK)
        self.queries = queries.withColumn(
            "home_block", _hash_bucket(_lookup_by_region(self.blocks, "home"))
        )

    def seeds(self) -> DataFrame:
        """Return each query's ranked top ``k`` from one block of its most promising region."""
        initial_visit = {
            "region": col("home"),
            "block": col("home_block"),
            "bar": lit(-math.inf),
        }
        return written_copy(
            _rank_top_k(self.best_of(self.queries.withColumns(initial_visit)), self.k)
        )

    def visits(self, seed_results: DataFrame) -> DataFrame:
        """Route each query to the remaining blocks that may match or beat its k-th seed score."""
        shared_regions = self.regions

        def find_eligible_regions(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            return shared_regions.value.within_reach(vectors, thresholds)

        # Lower scores are clamped to the minimum long, so that value cannot be used for pruning.
        kth_results = seed_results.filter(
            (col("rank") == self.k) & (col("score") > _LONG.min)
        )
        thresholds = kth_results.selectExpr(
            "query_id AS vec_id", "double(score) AS bar"
        )
        queries_with_threshold = salted_join(
            self.queries, thresholds, ["vec_id"], "left"
        ).fillna(-math.inf, "bar")
        eligible_regions = arrow_udf(find_eligible_regions, "array<int>")(
            "vector", "bar"
        )
        return (
            queries_with_threshold.withColumn("region", explode(eligible_regions))
            .withColumn("block", _explode_range(_lookup_by_region(self.blocks)))
            .filter("region != home OR block != home_block")
        )

    def best_of(self, visits: DataFrame) -> DataFrame:
        """Return the top ``k`` candidates for each visit.

        Each candidate block is replicated once per query shard (the ``share`` column). Regions
        with no visits are skipped.
        """
        k, segment_lengths = self.k, self.segment_lengths

        def search_tile(query_shard: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return search_block(
                query_shard,
                candidate_block,
                k,
                segment_lengths,
                query_shard["bar"].to_numpy(),
            )[0]

        visits_per_block = np.zeros(len(self.blocks))
        for region, count in visits.groupBy("region").count().collect():
            visits_per_block[region] = count / self.blocks[region]
        num_shards = _lookup_by_region(
            np.ceil(visits_per_block * self.width / QUERY_BLOCK)
        )
        sharded_visits = visits.withColumn("share", _hash_bucket(num_shards, seed=1))
        replicated_candidates = self.candidates.filter(num_shards > 0).select(
            "*",
            _hash_bucket(_lookup_by_region(self.blocks)).alias("block"),
            _explode_range(num_shards).alias("share"),
        )
        tiles = sharded_visits.select("vec_id", "vector", "bar", *_TILE).groupBy(*_TILE)
        tiles = tiles.cogroup(replicated_candidates.groupBy(*_TILE))
        return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def search_block(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    segment_lengths: Sequence[int],
    min_scores: np.ndarray | float = -math.inf,
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` in one candidate block, and the number of pairs scored.

    Candidates that score below a query's entry in ``min_scores`` are pruned.
    """
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    width_multiple = math.lcm(*segment_lengths)
    query_matrix, candidate_matrix = _to_padded_matrices(
        [queries["vector"], candidates["vector"]], width_multiple
    )
    level_stats = [
        (segment_statistics(query_matrix, n), segment_statistics(candidate_matrix, n))
        for n in segment_lengths
    ]
    # Allow for floating-point rounding error in the bounds.
    tolerances = (
        1e-9
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidate_matrix, axis=1).max(initial=0)
    )

    results = [np.zeros((3, 0), np.int64)]
    num_scored = 0
    for query_batch in _index_batches(len(query_matrix), _QUERY_STRIP):
        best = results[0]
        thresholds = min_scores - tolerances
        for candidate_batch in _index_batches(len(candidate_matrix), _CANDIDATE_STRIP):
            rows = query_batch
            pair_mask = query_ids[query_batch, None] != candidate_ids[candidate_batch]
            for query_stats, candidate_stats in level_stats:
                pair_mask &= (
                    query_stats[rows] @ candidate_stats[candidate_batch].T
                    >= thresholds[rows, None]
                )
                row_mask = pair_mask.any(axis=1)
                column_mask = pair_mask.any(axis=0)
                rows = rows[row_mask]
                candidate_batch = candidate_batch[column_mask]
                pair_mask = pair_mask[row_mask][:, column_mask]
            row, column = np.nonzero(pair_mask)
            row, column = rows[row], candidate_batch[column]
            scores = _inner_products(query_matrix[row], candidate_matrix[column])
            num_scored += len(scores)

            best = np.hstack(
                [best, np.stack([row, column, scores])[:, scores >= thresholds[row]]]
            )
            best = best[:, np.lexsort([best[1], ~best[2], best[0]])]
            _, ranks = expand_ranges(
                0,
                np.diff(np.flatnonzero(run_start_mask(best[0])), append=best.shape[1]),
            )
            # Candidates are sorted by id, so later ones lose ties and need a strictly higher score.
            full_rows, _, kth_scores = best[:, ranks == k - 1]
            thresholds[full_rows] = kth_scores + 1.0 - tolerances[full_rows]
            best = best[:, ranks < k]
        results.append(best)

    row, column, scores = np.hstack(results)
    return (
        pa.table(
            {
                "query_id": query_ids[row],
                "vec_id": candidate_ids[column],
                "score": scores,
            }
        ),
        num_scored,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scores.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _lookup_by_region(values: np.ndarray, region: str = "region") -> Column:
    return lit(values.astype(np.int32))[col(region)]


def _hash_bucket(num_buckets: Column, seed: int = 0) -> Column:
    """Hash each row's id and vector to a bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64(lit(seed), "vec_id", "vector"), num_buckets).cast("int")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _index_batches(count: int, size: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + size, count)) for start in range(0, count, size)
    ]


def _to_padded_matrices(
    columns: Sequence[pa.ChunkedArray], multiple: int
) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to one width divisible by ``multiple``."""
    lengths_by_column = [
        column.combine_chunks().value_lengths().to_numpy() for column in columns
    ]
    width = (
        math.ceil(
            max(lengths.max(initial=1) for lengths in lengths_by_column) / multiple
        )
        * multiple
    )
    return [to_padded_matrix(column, width) for column in columns]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, clamped to the int64 range.

    Integer sums wrap around on overflow, so a floating-point estimate is used to detect it.
    """
    exact = np.einsum("ij,ij->i", left, right)
    error = np.einsum("ij,ij->i", left, right, dtype=float, casting="unsafe") - exact
    return np.select(
        [error > 2.0**63, error < -(2.0**63)], [_LONG.max, _LONG.min], exact
    )
