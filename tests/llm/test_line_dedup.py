"""Tests for line dedup and its reversible index against a brute-force count. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from liftledger.llm import line_dedup
from liftledger.llm.cuckoo import CuckooFilter
from liftledger.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpora import assert_extras_pass_through, documents, edge_case_rows

FOOTER = "Subscribe to our newsletter"


def key_of(line):
    return line.encode().strip().lower().decode()


def reference_line_dedup(rows, indexed_rows):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in indexed_rows:
        for key in map(key_of, (text or "").split("\n")):
            if doc_id is not None and len(key) >= 20:
                doc_ids_by_key[key].add(doc_id)
    canonical_ids = {
        key: max(ids) for key, ids in doc_ids_by_key.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_ids.get(key_of(line), doc_id))
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def collect_row_counts(result):
    rows = result.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    return Counter(map(tuple, rows))


def make_corpus(ids):
    rng = random.Random(min(ids))
    lines = [f"this is line number {n} of the site" for n in range(60)]
    return [(n, "\n".join([FOOTER, *rng.choices(lines, k=6), "short"])) for n in ids]


def test_keys_ignore_ascii_case_and_surrounding_whitespace_and_count_code_points(spark):
    short, long = "é" * 19, "é" * 20
    rows = [
        (1, f"{FOOTER}\nbody\n\t{FOOTER.upper()} \r\n{short}\n{long}\n"),
        (2, f"{FOOTER}\n{short}\n{long}"),
        (3, f"{FOOTER}\n{FOOTER}\n{short}\n{long}"),
        (4, long.upper()),
        (None, FOOTER),
        *edge_case_rows(),
    ]
    result = dedup_lines(documents(spark, rows))
    expected = Counter(reference_line_dedup(rows, rows))
    assert collect_row_counts(result) == expected
    assert (1, 6, 3, f"body\n{short}\n") in expected
    assert_extras_pass_through(result, but=["kept_text"])


def test_empty_input_returns_no_rows(spark):
    assert not dedup_lines(documents(spark, [])).collect()


def test_deleting_documents_reverts_their_insertion(spark, tmp_path):
    old = make_corpus(range(20))
    new = make_corpus(range(20, 50))
    path = str(tmp_path / "index")
    LineIndex(spark, path).insert(documents(spark, old))
    index = LineIndex(spark, path)
    index.insert(documents(spark, new))
    assert collect_row_counts(index.dedup(documents(spark, old))) == Counter(
        reference_line_dedup(old, old + new)
    )
    index.delete(documents(spark, new + make_corpus([99])))
    assert collect_row_counts(index.dedup(documents(spark, old))) == Counter(
        reference_line_dedup(old, old)
    )
    with pytest.raises(ValueError, match="rule"):
        LineIndex(spark, path, min_docs=2)


def test_compaction_purges_deleted_documents_and_keeps_index_reversible(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "MAX_RUNS", 2)
    first = make_corpus(range(15))
    second = make_corpus(range(15, 30))
    third = make_corpus(range(30, 40))
    index = LineIndex(spark, str(tmp_path))
    index.insert(documents(spark, first + second + third))
    index.delete(documents(spark, third))
    assert not index.superseded()
    index.delete(documents(spark, second))
    assert len(index.superseded()) == 2
    index.compact()

    reopened = LineIndex(spark, str(tmp_path))
    assert collect_row_counts(reopened.dedup(documents(spark, first))) == Counter(
        reference_line_dedup(first, first)
    )
    (run_path,) = set(map(str, tmp_path.glob("run-*"))) - set(reopened.superseded())
    indexed_docs = (
        spark.read.parquet(f"{run_path}/references")
        .select("doc_id")
        .distinct()
        .collect()
    )
    assert sorted(row.doc_id for row in indexed_docs) == list(range(15))


def test_handles_hot_keys_and_filters_too_large_to_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 8)
    monkeypatch.setattr(line_dedup, "PROBE_ROWS", 16)
    monkeypatch.setattr(line_dedup, "COMMON_KEYS", 2)
    rows = make_corpus(range(40))
    assert collect_row_counts(dedup_lines(documents(spark, rows))) == Counter(
        reference_line_dedup(rows, rows)
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    hashes = np.arange(60_000)
    retained = hashes[:10_000]
    deleted = hashes[10_000:24_000]
    unseen = hashes[24_000:]
    cuckoo = CuckooFilter(CuckooFilter.of(hashes[:24_000]).to_bytes())
    assert cuckoo.contains(deleted).all() and cuckoo.contains(unseen).mean() < 0.001
    cuckoo.delete(deleted)
    assert cuckoo.contains(retained).all() and cuckoo.contains(deleted).mean() < 0.001
    assert cuckoo.insert(deleted) and cuckoo.contains(deleted).all()
    assert not cuckoo.insert(unseen)
