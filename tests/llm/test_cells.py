"""Tests that records are packed into few, dense cells at any shard count. All texts are synthetic."""

from collections import Counter

import numpy as np
import pytest

from liftledger.llm import cells, occurrences, substring_dedup
from liftledger.llm.cells import ShuffleRoute, cells_to_table
from tests.llm.corpora import documents, random_words
from tests.llm.test_substring_dedup import reference_substring_dedup, tokenize


@pytest.mark.parametrize(
    "shards, most", [(100, 100), (200_000, 448), (20_000_000, 4473)]
)
def test_routing_bounds_cell_count_and_preserves_records(shards, most):
    route = ShuffleRoute.to(shards)
    rng = np.random.default_rng(0)
    records = np.arange(1_000_000, dtype="u4").view([("place", "u4")])
    sent = route.outward(7, records, np.sort(rng.integers(0, shards, len(records))))
    received, senders = route.arrived(cells_to_table(sent), records.dtype)
    assert len(sent) <= most
    assert np.array_equal(received["place"], records["place"]) and (senders == 7).all()
    assert (
        len(route.homeward(7, records, np.sort(rng.integers(0, shards, len(records)))))
        <= most
    )


def test_dedup_with_two_relay_levels_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(occurrences, "SHARD_ENTRIES", 300)
    monkeypatch.setattr(cells, "FAN_OUT", 4)
    rows = [(n, " ".join(random_words(n % 37, 300, 4))) for n in range(40)] + [
        (40, None),
        (41, ""),
    ]
    assert len(ShuffleRoute.to(40 * 900 // 5 // 300).spans) == 2
    result = substring_dedup.dedup_substrings(documents(spark, rows), 7).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tokenize(row.kept_text))
        for row in result
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(rows, 7))
