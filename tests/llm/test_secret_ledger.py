"""Test secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from liftledger.llm.queries import document_secrets, table
from liftledger.llm.secret_ledger import SecretLedger, summarise_exposures, scan_secrets
from liftledger.llm.secret_rules import GENERIC_RULES, RULES, SecretRule
from tests.builders import Stopped, stopping_at_commit
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    make_df,
    edge_case_rows,
)

HISTORY_SCHEMA = "path string, version int, text string"
# Maps each kind to (regex, capture group of the secret, minimum secret length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
LEAK = "password = 'not-a-real-one'"
HARMLESS = "password = ask()"


def reference_secret_spans(text):
    matches = [
        (match.start(), priority, (kind, match.start(), match.end()))
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def spans(row):
    return [(finding.kind, finding.start, finding.end) for finding in row.findings]


def test_generic_rules_match_reference_on_edge_case_and_random_texts(spark):
    fragments = [
        *"\"':= \n😀é",
        "Token",
        "api_key",
        "APIKEY",
        "ſecret",
        "secret",
        "AKIA",
        "ABCDEFG",
    ]
    fragments += ["abcdef01", "0123456", "token=", "passwd: ", "zz", "/+"]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(1500)
    ] + edge_case_rows()
    rows += [
        (-1, "token: secret = abcdefghijklmnop"),
        (-2, "f" * 200_000),
        (-3, f"{LEAK} " * 3000),
    ]
    result = scan_secrets(documents(spark, rows), GENERIC_RULES)
    actual = result.collect()
    assert len(actual) == len(rows) and sum(bool(row.findings) for row in actual) > 300
    assert all(spans(row) == reference_secret_spans(row.text) for row in actual)
    assert_extras_pass_through(result)


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in (
        table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        spans_str = ",".join(
            ":".join(map(str, span)) for span in reference_secret_spans(text)
        )
        counts = [spans_str.count(kind) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    assert_rows_equal(document_secrets(spark, sample_dir), expected)


def test_detects_known_secret_formats_without_false_positives(spark):
    filler = "Madeup" * 6
    secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nMadeup==\n-----END EC PRIVATE KEY-----",
        "web_token": f"eyJ{filler}.eyJ{filler}.{filler}",
        "url_password": "://ann:madeup@",
        "bearer": f"Bearer {filler}",
        "github_token": f"ghp_{filler}",
        "slack_token": f"xoxb-1-{filler}",
        "stripe_key": f"sk_live_{filler}",
        "google_key": f"AIza{filler[:35]}",
    }
    non_secrets = [
        "see http://example.org:80/a@b",
        "Bearer of news",
        "ghp_short",
        "." + "eyJ" * 90_000,
    ]
    rows = [*((kind, f"é {secret} end") for kind, secret in secrets.items())]
    df = make_df(
        spark,
        rows + [(None, text) for text in non_secrets],
        "findings string, text string",
    )
    for row in scan_secrets(df.withColumn("kind", df.findings)).collect():
        assert spans(row) == (
            [(row.kind, 2, 2 + len(secrets[row.kind]))] if row.kind else []
        )


@pytest.mark.parametrize("huge", [False, True])
def test_incremental_update_scans_only_new_blob_rule_pairs(
    spark, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")

    def run_update(rules, rows):
        entries = SecretLedger(spark, str(tmp_path), rules).update(
            make_df(spark, rows, HISTORY_SCHEMA)
        )
        return sorted(
            [version.partition("@")[0] for version in e.rules]
            for e in entries.collect()
        )

    assign_rule, access_rule, _ = GENERIC_RULES
    rows = [(f"copy{n}", 1, LEAK) for n in range(30)] + [("a", 1, None), ("a", 2, "")]
    assert run_update([assign_rule], rows) == [["assign"]] * 2
    assert run_update([assign_rule], rows) == []
    rows += [("moved", 2, LEAK), ("b", 2, "token=brief")]
    assert run_update([assign_rule, access_rule], rows) == [["access"]] * 2 + [
        ["assign", "access"]
    ]

    history = make_df(spark, rows, HISTORY_SCHEMA)
    relaxed_rule = replace(assign_rule, min_length=5)
    assert run_update([relaxed_rule, access_rule], rows) == [["assign"]] * 3
    for rule, n_flagged in ((relaxed_rule, 32), (assign_rule, 31)):
        actual = SecretLedger(spark, str(tmp_path), [rule]).scan(history).collect()
        assert (
            sorted(len(row.findings) for row in actual)
            == [0] * (34 - n_flagged) + [1] * n_flagged
        )


def test_interrupted_update_is_retried_and_stores_no_plaintext_secret(spark, tmp_path):
    history = make_df(spark, [("a", 1, LEAK)], HISTORY_SCHEMA)
    ledger = SecretLedger(spark, str(tmp_path))
    with stopping_at_commit("_runs"), pytest.raises(Stopped):
        ledger.update(history)
    assert ledger.entries().isEmpty()
    assert [spans(row) for row in ledger.scan(history).collect()] == [
        [("assign", 0, 26)]
    ]
    stored = [pq.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")]
    assert "not-a-real-one" not in repr(stored)


def test_secret_removed_in_later_version_is_still_reported(spark):
    versions = [HARMLESS, LEAK, f"{LEAK}\n{LEAK}", HARMLESS]
    rows = [("a", version, text) for version, text in enumerate(versions)]
    rows += [(None, 7, LEAK), ("b", None, LEAK)]
    exposures = summarise_exposures(
        scan_secrets(make_df(spark, rows, HISTORY_SCHEMA), GENERIC_RULES)
    )
    fingerprint = "assign", hashlib.sha256(b"not-a-real-one").hexdigest()
    assert_rows_equal(
        exposures,
        [("a", *fingerprint, 2, 1, 2, False), (None, *fingerprint, 1, 7, 7, True)],
    )


def test_handles_empty_input_and_rejects_empty_or_duplicate_rules(spark, tmp_path):
    assert scan_secrets(documents(spark, [])).isEmpty()
    for rules in ([], [*RULES, SecretRule("hex", "x")]):
        with pytest.raises(ValueError):
            SecretLedger(spark, str(tmp_path), rules)
