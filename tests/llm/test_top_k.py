"""Test exact top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from liftledger.llm import top_k as search
from liftledger.llm.top_k import RegionSearch, quantize, search_block, top_k
from tests.llm.corpora import make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    def score(left, right):
        return max(min(sum(a * b for a, b in zip(left, right)), 2**63 - 1), -(2**63))

    for query_id, query in queries:
        ranked = sorted(
            (-score(query, candidate), n)
            for n, candidate in candidates
            if n != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_handles_ties_duplicates_and_ragged_vectors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 200)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 4000)
    rng = np.random.default_rng(0)
    rows = [(n, rng.integers(-2, 3, 5 + n % 3).tolist()) for n in range(1200)]
    rows += [(n, [2] * 7) for n in range(1200, 1800)] + [(1300, [2] * 7)]
    rows += [(2000, []), (2020, [0, 0]), (2040, [2**40, -(2**40)]), (2041, [2**40])]
    invalid_rows = [(None, [9] * 7), (3000, None), (3020, [9, None])]
    vectors = make_df(spark, rows + invalid_rows, VECTORS_SCHEMA).withColumn(
        "score", lit("mine")
    )
    result = top_k(vectors.filter("vec_id % 20 = 0"), vectors)
    queries = {n: vector for n, vector in rows if n % 20 == 0}
    assert sorted(result.collect()) == sorted(
        reference_top_k(queries.items(), rows, 10)
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    small_df = make_df(spark, [(1, [1, 2]), (2, [-3, 1])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert sorted(top_k(small_df, small_df).collect()) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert (
        not top_k(small_df, empty_df).collect()
        and not top_k(empty_df, small_df).collect()
    )


def test_score_bounds_prune_most_candidates():
    vectors = np.random.default_rng(1).integers(-100, 100, (5000, 64)).cumsum(axis=1)
    table = pa.table({"vec_id": np.arange(5000), "vector": list(vectors)})
    result, n_scored = search_block(table[:20], table, 10, (16, 4, 2))
    scores = vectors[:20] @ vectors.T
    np.fill_diagonal(scores, scores.min())
    assert result["score"].to_pylist() == (-np.sort(-scores)[:, :10]).ravel().tolist()
    assert n_scored < 0.1 * 20 * 5000


def test_prunes_most_blocks_for_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 200 * 64)
    rng = np.random.default_rng(2)
    centroids = rng.normal(0, 100, (30, 64))
    vectors = (
        centroids[rng.integers(0, 30, 6000)] + rng.normal(0, 15, (6000, 64))
    ).astype(int)
    candidates = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries = candidates.filter("vec_id % 20 = 0")

    region_search = RegionSearch(queries, candidates, 10, (16, 4, 2))
    assert (
        300 + region_search.visits(region_search.seeds()).count()
        < 0.2 * 300 * region_search.blocks.sum()
    )

    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = scores.min()
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    expected = [
        (20 * row, rank + 1, n, scores[row, n])
        for (row, rank), n in np.ndenumerate(top_ids)
    ]
    assert sorted(top_k(queries, candidates).collect()) == expected


def test_handles_queries_with_more_dimensions_than_candidates(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 30)
    rows = [(n, [n % 7 - 3, n % 5, -n]) for n in range(60)]
    queries = [(100, [1, -2, 1, 50, 50]), (101, [0, 0, 0, 9]), (102, [0, 0, 2**62])]
    result = top_k(
        make_df(spark, queries, VECTORS_SCHEMA),
        make_df(spark, rows, VECTORS_SCHEMA),
        k=4,
    )
    assert sorted(result.collect()) == sorted(reference_top_k(queries, rows, 4))


def test_handles_identical_candidate_rows(spark):
    result = top_k(
        make_df(spark, [(1, [2])], VECTORS_SCHEMA),
        make_df(spark, [(5, [3])] * 900, VECTORS_SCHEMA),
        k=2,
    )
    assert sorted(result.collect()) == [(1, 1, 5, 6), (1, 2, 5, 6)]


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001], [1.0, math.nan], [-math.inf], [None], None, [3e38]]
    floats_df = make_df(spark, enumerate(rows), "n int, x array<float>")
    vectors = floats_df.select("n", quantize(col("x")))
    assert [row[1] for row in sorted(vectors.collect())] == [
        [512, -1],
        *[None] * 4,
        [2**63 - 1],
    ]
