"""Tests for benchmark decontamination against a brute-force search. All texts are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from liftledger.llm.decontamination import find_contamination
from liftledger.llm.words import SPLIT_ON_PUNCTUATION_LOWER, WordBatch
from liftledger.llm.wu_manber import WindowSearch
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    make_df,
    edge_case_rows,
    random_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(matched_ids))


def findings(result):
    for row in result.collect():
        hit_positions = tuple(pos for span in row.hit_spans for pos in range(*span))
        assert row.n_hit == len(hit_positions) and row.contaminated == bool(
            hit_positions
        )
        yield row.doc_id, row.n_words, hit_positions, tuple(row.item_ids)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_finds_all_dense_overlapping_matches(spark, shard_bytes):
    items = [(n, " ".join(random_words(n, 3 + n, vocabulary=3))) for n in range(1, 14)]
    items += [
        (None, "W0-w0,w0 w1"),
        (2, "émile"),
        (2, "émile"),
        (20, None),
        (21, " ?! "),
    ]
    rows = [
        (n, " ".join(random_words(100 + n, 8 * n, vocabulary=3))) for n in range(40)
    ] + edge_case_rows()
    result = find_contamination(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA), 7, shard_bytes
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 7)) for doc_id, text in rows
    ]
    assert Counter(findings(result)) == Counter(expected)


def test_match_requires_ten_words_ignoring_case_and_punctuation(spark):
    item_words = random_words(1, 30)
    rows = [
        (1, "Intro: " + ",\n".join(item_words[5:15]).upper() + "!"),
        (2, " ".join(item_words[5:14])),
        # These two would match if a window could cross document boundaries.
        (3, " ".join(item_words[:5])),
        (4, " ".join(item_words[5:10])),
    ]
    result = find_contamination(
        documents(spark, rows),
        make_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA),
    )
    assert sorted(findings(result)) == [
        (1, 11, tuple(range(1, 11)), ("7",)),
        (2, 9, (), ()),
        (3, 5, (), ()),
        (4, 5, (), ()),
    ]
    assert_extras_pass_through(result)


def test_empty_tables(spark):
    assert not find_contamination(
        documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).collect()
    result = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert list(findings(result)) == [(1, 2, (), ())]


def test_shift_table_skips_most_uncontaminated_text():
    items, text = (
        WordBatch.of(
            pa.array([" ".join(random_words(seed, count))]), SPLIT_ON_PUNCTUATION_LOWER
        )
        for seed, count in ((1, 2000), (2, 50_000))
    )
    (table,) = WindowSearch(items, 10).tables
    assert len(table.stops(text.hashes())) < 500


def test_shared_window_is_compared_once_per_occurrence(monkeypatch):
    items = [" ".join(random_words(0, 12) + random_words(n, 3)) for n in range(1, 1001)]
    batches = [
        WordBatch.of(pa.array(texts), SPLIT_ON_PUNCTUATION_LOWER)
        for texts in (items, [" ".join(items)])
    ]
    calls, original_run = [], WordBatch.run
    monkeypatch.setattr(
        WordBatch, "run", lambda *args: calls.append(args) or original_run(*args)
    )
    matches = list(WindowSearch(batches[0], 10).occurrences(batches[1]))
    assert {item for *_, matched_items in matches for item in matched_items} == set(
        range(1000)
    )
    assert len(matches) == 6000 and len(calls) < 3 * len(matches)
