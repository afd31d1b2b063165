"""Test near-deduplication against a brute-force all-pairs reference. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from liftledger.llm import components, crowds, near_dedup, tiles
from liftledger.llm.components import connected_components
from liftledger.llm.minhash import MultiIndex
from liftledger.llm.near_dedup import near_duplicates
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    make_df,
    edge_case_rows,
    random_words,
)


def shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1)) if words}


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_near_dedup(rows):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if left and 7 * len(left & right) >= 3 * (len(left) + len(right))
    ]
    roots = reference_connected_components(dict(shingle_sets), edges)
    return Counter(
        (n, len(shingles(text)), roots.get(n), roots.get(n) == n) for n, text in rows
    )


def collect_row_counts(df):
    rows = df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    return Counter(map(tuple, rows))


def make_near_duplicates():
    """Build variants above and below the threshold, a chain, exact duplicates and short texts."""
    rng, texts = random.Random(1), []
    for cluster, size in enumerate([90, 12, 12, 6, 3, 2, 2]):
        for _ in range(size):
            words = random_words(cluster, 110)
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(110)] = f"edit{rng.random()}"
            texts.append(words)
    texts += [random_words(50, 400)[i : i + 100] for i in range(0, 300, 11)]
    texts += [
        random_words(51, 44),
        random_words(51, 34),
        random_words(52, 45),
        random_words(52, 34),
    ]
    texts += [
        ["Two", "words"],
        ["two\n", "WORDS"],
        ["two"],
        *[random_words(53, 60)] * 15,
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_components_match_all_pairs_reference(spark):
    rows = make_near_duplicates() + edge_case_rows()
    result = near_duplicates(documents(spark, rows))
    assert collect_row_counts(result) == reference_near_dedup(rows)
    assert_extras_pass_through(result)


@pytest.mark.parametrize("leaders_tried", [0, 1])
def test_tiling_preserves_components(spark, monkeypatch, leaders_tried):
    monkeypatch.setattr(near_dedup, "_LEADERS_TRIED", leaders_tried)
    monkeypatch.setattr(near_dedup, "CHUNK_BYTES", 8000)
    monkeypatch.setattr(tiles, "TILE_BYTES", 6000)
    monkeypatch.setattr(crowds, "CROWD", 2)
    rows = make_near_duplicates()
    assert collect_row_counts(
        near_duplicates(documents(spark, rows))
    ) == reference_near_dedup(rows)


def make_templated_pages(count, body_length_fn):
    """Build pages that share a 140-word template, plus a near-duplicate of every tenth page."""
    pages = [
        random_words(0, 140) + random_words(n, body_length_fn(n))
        for n in range(1, count + 1)
    ]
    return list(
        enumerate(map(" ".join, pages + [[*page, "more"] for page in pages[::10]]))
    )


def test_templated_pages_match_all_pairs_reference(spark):
    rows = make_templated_pages(250, lambda n: 5 + n % 70)
    assert collect_row_counts(
        near_duplicates(documents(spark, rows))
    ) == reference_near_dedup(rows)


@pytest.mark.parametrize("own_words", [30, 60])
def test_templated_pages_avoid_quadratic_candidate_pairs(spark, monkeypatch, own_words):
    pair_counts = []

    def spy_spanning_links(members, *args):
        pair_count_df = (
            members.groupBy("group").count().selectExpr("sum(count * (count - 1) / 2)")
        )
        pair_counts.append(pair_count_df.first()[0] or 0)
        return tiles.spanning_links(members, *args)

    monkeypatch.setattr(near_dedup, "spanning_links", spy_spanning_links)
    rows = make_templated_pages(1000, lambda _: own_words)
    assert near_duplicates(documents(spark, rows)).filter("kept").count() == 1000
    assert sum(pair_counts) < 20 * len(rows), pair_counts


def test_empty_input_returns_no_rows(spark):
    assert not near_duplicates(documents(spark, [])).collect()


def test_rejects_index_with_high_miss_rate_at_threshold(spark):
    assert MultiIndex().miss_rate(0.75) < 2.5e-6
    with pytest.raises(ValueError, match="would miss"):
        near_duplicates(documents(spark, []), threshold=0.5)


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(chunks=10, width=7, errors=2)]
)
def test_signatures_within_hamming_radius_share_a_key(index):
    rng = np.random.default_rng(0)
    left = rng.integers(0, 1 << 16, (300, index.chunks, index.width), np.uint16)
    # Worst case: all chunks but one have one more mismatch than the index tolerates.
    mismatches = np.full((300, index.chunks, 1), index.errors + 1)
    mismatches[np.arange(300), rng.integers(0, index.chunks, 300)] -= 1
    right = left ^ (rng.random(left.shape).argsort(axis=2) < mismatches)
    left = left.reshape(300, -1)
    right = right.reshape(300, -1)
    assert ((left != right).sum(axis=1) == index.radius).all()
    assert ((index.keys(left) == index.keys(right)).sum(axis=1) == 1).all()


def test_large_graph_contraction_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 40)
    nodes = random.Random(2).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:90], nodes[1:91]),
        *((nodes[100], leaf) for leaf in nodes[101:180]),
    ]
    edges += zip(nodes[180::2], nodes[181::2])
    actual = connected_components(make_df(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        reference_connected_components({n for e in edges for n in e}, edges).items()
    )
