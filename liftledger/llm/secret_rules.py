"""Regex rules for detecting credentials in text, implemented as column expressions."""

from __future__ import annotations

import hashlib
import json
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_extract, sha2, struct, transform

from liftledger.llm.identifiers import Identifier


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret using leftmost, non-overlapping matches of a Java regex.

    ``group`` is the capture group of ``pattern`` that holds the secret. If the secret has fewer
    than ``min_length`` characters, the match is discarded and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    # Prefilter: every match contains this substring, so texts without it can skip the regex.
    needs: str = ""

    @property
    def version(self) -> str:
        """The kind plus a hash of all fields, so any change to the rule produces a new version."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()
        return f"{self.kind}@{digest[:16]}"

    def findings(self, text: Column) -> Column:
        """Return each match's ``start`` and ``end``, with a ``fingerprint`` instead of the secret."""

        def extract_secret(match: Column) -> Column:
            return (
                regexp_extract(match, self.pattern, self.group) if self.group else match
            )

        def build_finding(span: Column) -> Column:
            return struct(
                lit(self.version).alias("rule"),
                span.start.alias("start"),
                span.end.alias("end"),
                sha2(extract_secret(span.value), 256).alias("fingerprint"),
            )

        def meets_min_length(match: Column) -> Column:
            return length(extract_secret(match)) >= self.min_length

        matcher = Identifier(self.kind, self.pattern, meets_min_length, self.needs)
        return transform(matcher.spans(text), build_finding)


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", needs="AKIA"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with published formats. The lookbehinds anchor matches to the start of a word, which
# avoids quadratic matching time on long words.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++(?:-----END [A-Z ]*KEY-----)?",
        needs="PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", needs=".eyJ"
    ),
    SecretRule("url_password", r"://[^\s:/@]*+:([^\s/@]++)@", group=1, needs="://"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1, needs="Bearer "),
    SecretRule("github_token", r"(?<!\w)gh[opsur]_[A-Za-z0-9]{36,}", needs="_"),
    SecretRule("slack_token", r"xox[abprs]-[0-9][A-Za-z0-9-]{10,}", needs="xox"),
    SecretRule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{20,}", needs="k_live_"),
    SecretRule("google_key", r"AIza[\w-]{35}", needs="AIza"),
)

RULES = (*GENERIC_RULES, *FORMAT_RULES)
