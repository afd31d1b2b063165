"""Test substring deduplication against an in-memory n-gram index. All texts are synthetic."""

from collections import Counter

import pytest

from liftledger.llm import occurrences, substring_dedup
from liftledger.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    edge_case_rows,
    random_words,
)


def tokenize(text):
    return tuple((text or "").encode().split())


def reference_substring_dedup(rows, window):
    def extract_ngrams(doc_id, words):
        starts = range(0 if doc_id is None else len(words) - window + 1)
        return [(words[start : start + window], (doc_id, start)) for start in starts]

    first_seen = {}
    for doc_id, text in rows:
        for ngram, position in extract_ngrams(doc_id, tokenize(text)):
            first_seen[ngram] = min(first_seen.get(ngram, position), position)
    for doc_id, text in rows:
        words = tokenize(text)
        duplicate_starts = [
            position[1]
            for ngram, position in extract_ngrams(doc_id, words)
            if first_seen[ngram] < position
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_words


@pytest.mark.parametrize("window, vocabulary", [(20, 2), (7, 4)])
def test_removes_duplicates_at_every_offset_and_across_chunks(
    spark, monkeypatch, window, vocabulary
):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(occurrences, "SHARD_ENTRIES", 10_000)
    passage = random_words(1, window)
    rows = [(n, " ".join(random_words(n, 300, vocabulary))) for n in range(25)]
    shifted = [
        random_words(n + 30, n) + passage + random_words(n + 60, n % 3)
        for n in range(13)
    ]
    rows += [(50 - n, " ".join(words)) for n, words in enumerate(shifted)]
    rows += [
        (60, " ".join(passage[1:] + ["other"])),
        (61, "again " * 90),
        *edge_case_rows(),
    ]
    result = dedup_substrings(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tokenize(row.kept_text))
        for row in result
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(rows, window))


def test_reports_maximal_span_with_source_and_preserves_whitespace(spark):
    passage = random_words(1, 55)
    source_text = "a b c " + " ".join(passage) + " d"
    rows = [
        (2, "Title\n\n" + "\t".join(passage) + "\nThe  end"),
        (1, source_text),
        (3, None),
    ]
    result = dedup_substrings(documents(spark, rows))
    actual = {row.doc_id: (row.kept_text, row.repeats) for row in result.collect()}
    assert actual == {
        1: (source_text, []),
        2: ("Title\n\nThe  end", [(1, 56, 1, 3)]),
        3: (None, []),
    }
    assert_extras_pass_through(result, but=["kept_text"])


def test_empty_input_returns_no_rows(spark):
    assert not dedup_substrings(documents(spark, [])).collect()
