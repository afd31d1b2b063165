"""Tests for BM25 search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from liftledger.llm import lexical_search
from liftledger.llm.lexical_search import Bm25, LexicalIndex
from liftledger.llm.list_traversal import Postings, TopKCollector
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_df, edge_case_rows

QUERIES_SCHEMA = "item_id string, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_bm25(rows, queries, k, k1=12, b=25):
    docs = [
        (n, Counter(terms(text))) for n, text in rows if n is not None and terms(text)
    ]
    n_docs = len(docs)
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    query_terms = defaultdict(list)
    for item_id, text in set(queries):
        query_terms[item_id] += terms(text)

    def score(words, counts):
        norm = 100 - b + b * counts.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[word] + 1)))
            * (10**9 * counts[word] // (1000 * counts[word] + k1 * norm))
            for word in words
            if word in counts
        )

    for item_id, words in query_terms.items():
        top_k = sorted((-score(words, counts), doc_id) for doc_id, counts in docs)[:k]
        yield from (
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(top_k, 1)
            if s
        )


def skewed(rng, count):
    return " ".join(f"w{int(300 ** rng.random())}" for _ in range(count))


def random_posting_lists(rng, size):
    for density in rng.choice([0.002, 0.01, 0.05, 0.4, 0.9], rng.integers(1, 12)):
        doc_indices = np.sort(
            rng.choice(size, math.ceil(density * size), replace=False)
        )
        impacts = rng.integers(3, 7, len(doc_indices))
        yield Postings(
            doc_indices, impacts, int(impacts.max()), round(-10 * math.log(density))
        )


@pytest.mark.parametrize(
    "short", [0, 100, 1000], ids=["all long", "hybrid", "all short"]
)
def test_top_k_is_exact_and_skips_most_documents_at_any_list_threshold(short):
    rng = np.random.default_rng(0)
    n_visited = 0
    n_matching = 0
    for _ in range(60):
        collector = TopKCollector(int(rng.integers(1, 12)))
        scores = Counter()
        for doc_ids in rng.permutation(3000).reshape(3, 1000).tolist():
            posting_lists = list(random_posting_lists(rng, 1000))
            collector.search(posting_lists, doc_ids, short)
            for postings in posting_lists:
                for doc_index, impact in zip(postings.places, postings.impacts):
                    scores[doc_ids[doc_index]] += postings.weight * impact
        assert (
            collector.best()
            == sorted(scores.items(), key=lambda s: (-s[1], s[0]))[: collector.k]
        )
        n_visited = n_visited + collector.visited
        n_matching = n_matching + len(scores)
    assert n_visited < n_matching / 4


@pytest.mark.parametrize("in_small_pieces", [False, True])
def test_edge_cases_and_ties_match_brute_force(
    spark, monkeypatch, request, in_small_pieces
):
    if in_small_pieces:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 4000)
        monkeypatch.setattr(lexical_search, "QUERY_BLOCK_TERMS", 60)
    rng = random.Random(0)
    rows = [(n, skewed(rng, 1 + n % 50)) for n in range(400)] + edge_case_rows()
    rows += [(n, "w1 w200 the same") for n in range(1000, 1200)]
    rng.shuffle(rows)
    queries = [(f"q{n}", skewed(rng, 1 + n)) for n in range(20)]
    queries += [
        ("tie", "The, the SAME"),
        ("case", "ÉMILE"),
        ("none", "absent"),
        ("null", None),
    ]
    queries += [
        (None, "one y"),
        ("two", "w7"),
        ("two", "w7"),
        ("two", "w9"),
        ("x", "x" * 300_000),
    ]
    queries_df = make_df(spark, queries, QUERIES_SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS rank", "3 AS query"
    )
    result = LexicalIndex.build(documents(spark, rows)).search(queries_df, k=7)
    assert_rows_equal(result, reference_bm25(rows, queries, 7))


def test_saved_index_supports_new_queries_and_parameters(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, skewed(rng, n)) for n in range(60)]
    queries = [("q", skewed(rng, 9))]
    LexicalIndex.build(documents(spark, rows)).postings.write.parquet(
        f"{tmp_path}/index"
    )
    index = LexicalIndex(spark.read.parquet(f"{tmp_path}/index"))
    result = index.search(make_df(spark, queries, QUERIES_SCHEMA), 100, Bm25(20, 100))
    assert_rows_equal(result, reference_bm25(rows, queries, 100, k1=20, b=100))


def test_incremental_update_matches_full_rebuild(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 500)
    rng = random.Random(2)
    old = [(n % 70, skewed(rng, n % 30)) for n in range(80)]
    new = [(n, skewed(rng, 20)) for n in range(60, 90)]
    queries = [(f"q{n}", skewed(rng, 8)) for n in range(5)]
    deleted_ids = [*range(5, 45), *range(60, 70), 61, 999, None]
    index = LexicalIndex.build(documents(spark, [])).with_documents(
        documents(spark, old)
    )
    index = index.without_documents(make_df(spark, zip(deleted_ids), "doc_id long"))
    result = index.with_documents(documents(spark, new)).search(
        make_df(spark, queries, QUERIES_SCHEMA), 100
    )
    assert_rows_equal(
        result,
        reference_bm25(
            [row for row in old if row[0] not in deleted_ids] + new, queries, 100
        ),
    )


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    index = LexicalIndex.build(documents(spark, [(1, "one")]))
    assert index.search(make_df(spark, [], QUERIES_SCHEMA)).isEmpty()
    queries_df = make_df(spark, [("q", "one")], QUERIES_SCHEMA)
    for rows in ([], [(1, "..."), (2, None)]):
        assert LexicalIndex.build(documents(spark, rows)).search(queries_df).isEmpty()
    with pytest.raises(ValueError):
        index.search(queries_df, k=0)
    with pytest.raises(ValueError):
        Bm25(b_percent=101)
