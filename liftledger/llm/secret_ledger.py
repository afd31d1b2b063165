"""Incremental secret scanning over file version history, using only built-in DataFrame functions.

Most file versions duplicate earlier content, at the same path or a different one. The ledger
therefore keys each distinct content (a *blob*) by its SHA-256 and records which rule versions have
scanned it, along with their findings. A scan processes only the (blob, rule) pairs missing from
the ledger. Neither file contents nor secrets are stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    element_at,
    flatten,
    inline,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from liftledger.llm.frames import text
from liftledger.llm.secret_rules import RULES, SecretRule
from liftledger.scaling import fits_broadcast, join_null_safe, salted_join, written_copy
from liftledger.session import new_run_folder
from liftledger.sources.files import CommitLog
from liftledger.sources.partitions import read_partitions

SCAN_COLUMN_TYPES = {
    "blob": "binary",
    "rules": "array<string>",
    "findings": "array<struct<rule: string, start: int, end: int, fingerprint: string>>",
}


def blob_id() -> Column:
    """Return the SHA-256 of the ``text`` column, treating null as an empty string."""
    return unhex(sha2(coalesce(text(), lit("")), 256))


class SecretLedger:
    """Scan results persisted at ``path``. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("a scan needs at least one rule, and no kind twice")
        self.spark = spark
        self.path = path
        self.rules = rules
        self._journal = CommitLog(spark, f"{path}/_runs")

    def entries(self) -> DataFrame:
        """Return one row per scan of a blob, with the ``rules`` applied and their findings."""
        return read_partitions(self.spark, self.path, SCAN_COLUMN_TYPES, self._runs())

    def update(self, versions_df: DataFrame) -> DataFrame:
        """Scan each ``text`` with the rules not yet applied to it and return the new entries.

        Entries are committed only after all are written, so an interrupted update is safe to retry.
        """
        rule_findings = [
            when(array_contains("rules", rule.version), rule.findings(col("text")))
            for rule in self.rules
        ]
        findings = flatten(array_compact(array(*rule_findings))).alias("findings")
        run_partition = f"run=r{uuid.uuid4().hex}"
        entries_df = self._unseen(versions_df).select("blob", "rules", findings)
        entries_df.write.parquet(f"{self.path}/{run_partition}", compression="zstd")
        self._journal.commit({"runs": [*self._runs(), run_partition]})
        return read_partitions(
            self.spark, self.path, SCAN_COLUMN_TYPES, [run_partition]
        )

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Update the ledger and return the input with ``blob`` and ``findings`` columns added.

        Each finding has ``kind``, ``start``, ``end`` (in code points, end exclusive) and
        ``fingerprint``, the SHA-256 of the secret. Findings are sorted by start, then by rule
        order. Findings from earlier rule versions are excluded.

        Only ``text`` is read, so rows may have any key columns, including null or duplicate keys.
        There is one output row per input row, and existing ``blob`` and ``findings`` columns are
        replaced. Null or empty text has no findings. Each text is held in memory in full and
        scanned in linear time.
        """
        self.update(versions_df)
        keyed_df = versions_df.select(
            struct("*").alias("given"), blob_id().alias("blob")
        )
        joined_df = salted_join(keyed_df, self._findings(), ["blob"], "left")
        input_cols = [
            name
            for name in versions_df.columns
            if name.lower() not in ("blob", "findings")
        ]
        return joined_df.select(
            *(col("given")[name].alias(name) for name in input_cols),
            "blob",
            coalesce("findings", array()).alias("findings"),
        )

    def _runs(self) -> list[str]:
        return self._journal.read().get("runs", [])

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _unseen(self, versions_df: DataFrame) -> DataFrame:
        """Return the deduplicated blobs that need scanning, each with its pending ``rules``."""
        blobs_df = versions_df.select(blob_id().alias("blob"), text().alias("text"))
        if not self._runs():
            return blobs_df.dropDuplicates(["blob"]).withColumn(
                "rules", self._versions()
            )
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        missing_rules = array_except(self._versions(), coalesce("seen", array())).alias(
            "rules"
        )
        pending_df = (
            blobs_df.select("blob")
            .distinct()
            .join(scanned_df, "blob", "left")
            .select("blob", missing_rules)
        )
        pending_df = written_copy(pending_df.filter(size("rules") > 0))
        n_pending = pending_df.count()
        row_bytes = 32 + sum(len(rule.version) for rule in self.rules)
        if fits_broadcast(n_pending, n_pending * row_bytes):
            # The broadcast join filters out already scanned texts before the shuffle.
            return blobs_df.join(broadcast(pending_df), "blob").dropDuplicates(["blob"])
        return blobs_df.dropDuplicates(["blob"]).join(pending_df, "blob")

    def _findings(self) -> DataFrame:
        """Return the findings of the current rule versions, grouped by blob."""

        def with_sort_key(finding: Column) -> Column:
            rank = array_position(self._versions(), finding.rule).cast("int")
            return struct(
                finding.start.alias("start"), rank.alias("rank"), finding.alias("found")
            )

        def format_finding(entry: Column) -> Column:
            kind = element_at(lit([rule.kind for rule in self.rules]), entry.rank)
            details = (
                entry.found[name].alias(name)
                for name in ("start", "end", "fingerprint")
            )
            return struct(kind.alias("kind"), *details)

        ranked_findings = transform(flatten(collect_list("findings")), with_sort_key)
        current_findings = sort_array(
            F.filter(ranked_findings, lambda entry: entry.rank > 0)
        )
        flagged_df = self.entries().filter(size("findings") > 0)
        return flagged_df.groupBy("blob").agg(
            transform(current_findings, format_finding).alias("findings")
        )


def scan_secrets(docs_df: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Run ``SecretLedger.scan`` with a new ledger in the shared folder."""
    spark = docs_df.sparkSession
    return SecretLedger(spark, new_run_folder(spark, "secrets"), rules).scan(docs_df)


def summarise_exposures(
    scanned_df: DataFrame, path: str = "path", version: str = "version"
) -> DataFrame:
    """Return one row per path and secret, with ``still_there`` true if it is in the latest version.

    A removed secret is still readable in ``n_versions`` versions, from ``first_version`` to
    ``last_version``, so it must be revoked too. Rows with a null version are ignored.
    """
    history_df = scanned_df.select(
        col(path).alias("path"), col(version).alias("version"), "findings"
    )
    history_df = history_df.filter(isnotnull("version"))
    latest_df = history_df.groupBy("path").agg(F.max("version").alias("head"))
    exposures_df = (
        history_df.select("path", "version", inline("findings"))
        .groupBy("path", "kind", "fingerprint")
        .agg(
            count_distinct("version").alias("n_versions"),
            F.min("version").alias("first_version"),
            F.max("version").alias("last_version"),
        )
    )
    in_latest_version = (col("last_version") == col("head")).alias("still_there")
    return join_null_safe(exposures_df, latest_df, ["path"]).select(
        *exposures_df.columns, in_latest_version
    )
