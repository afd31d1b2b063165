"""Boilerplate line removal, backed by an incremental index that supports inserts and deletes.

Every index update appends a run of three tables:

- ``references``: the change in each document's reference count for each line key;
- ``counts``: for each affected repeated key, its exact document count and its keeper, the document
  with the largest id, which retains the line;
- ``filters``: one cuckoo filter of the repeated keys per shard.

The filters rule out nearly all lines of a document, and the rest are checked against the counts.
The counts also track exactly when a key enters or leaves a filter, which makes filter deletes safe.
Runs are compacted periodically, so the index grows with the corpus rather than its update history.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_set,
    conv,
    count,
    count_if,
    desc,
    expr,
    flatten,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from liftledger import scaling
from liftledger.llm.arrays import blocks, binary_to_matrix
from liftledger.llm.cuckoo import CuckooFilter
from liftledger.llm.frames import keyed_texts, share, text, with_lookup
from liftledger.llm.words import BLOCK_BYTES
from liftledger.scaling import broadcast_if_small, salted_join, union_all, written_copy
from liftledger.session import new_run_folder
from liftledger.sources.files import CommitLog, list_child_names

# The shard count doubles when the average number of keys per shard exceeds this.
SHARD_KEYS = 250_000
# Number of lines each task probes against a filter that is not broadcast.
PROBE_ROWS = 500_000
# Number of most frequent keys whose keepers are broadcast, at 40 bytes each.
COMMON_KEYS = 1000
# An update compacts the index first once it has this many runs.
MAX_RUNS = 16

_TABLES = {
    "references": "key binary, doc_id long, copies long",
    "counts": "key binary, run int, n_docs long, keeper long, change int",
    "filters": "shard long, filter binary",
}
_LINES = "row binary, doc_id long, key binary, positions array<int>"


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Build a new ``LineIndex`` over the documents and use it to deduplicate their lines.

    Each text and its lines are held in task memory in full, however long the text is.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_run_folder(spark, "line-index"), min_chars, min_docs)
    index.insert(docs)
    return index.dedup(docs)


class LineIndex:
    """Incremental index of a corpus's lines, stored at ``path``. Supports one writer at a time.

    Texts are split on line feeds. A line's key is the line with leading and trailing ASCII
    whitespace stripped and A-Z lowercased. A key is repeated if it has at least ``min_chars`` code
    points and occurs in at least ``min_docs`` documents. Rows that share an id count as one
    document, and rows with a null id are not indexed. Updates are atomic.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_chars: int = 20, min_docs: int = 3
    ):
        self.spark, self.path = spark, path
        self.min_chars = min_chars
        self.min_docs = min_docs
        self._journal = CommitLog(spark, f"{path}/_journal")
        rule = [min_chars, min_docs]
        self._state = self._journal.read() or {"rule": rule, "runs": [], "shards": 0}
        if self._state["rule"] != rule:
            raise ValueError(
                f"the index at {path} was built with the rule {self._state['rule']}"
            )

    def insert(self, docs: DataFrame) -> None:
        """Add documents to the index."""
        self._update(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Remove documents, which must be passed as inserted. Unknown documents are ignored."""
        self._update(docs, -1)

    def compact(self) -> None:
        """Merge all runs into one and purge deleted entries. Query results are unchanged."""
        previous_runs = self._state["runs"]
        run = _new_run_id()
        if len(previous_runs) < 2:
            return
        references = self._read("references", previous_runs).groupBy("key", "doc_id")
        references = references.agg(F.sum("copies").alias("copies"))
        self._write(references.filter("copies > 0"), run, "references")
        reset_columns = {"run": lit(0), "change": lit(0)}
        self._write(
            self._repeated(previous_runs).withColumns(reset_columns), run, "counts"
        )
        self._write(self._read("filters", previous_runs[-1:]), run, "filters")
        self._commit(runs=[run])

    def superseded(self) -> list[str]:
        """List the folders of compacted and uncommitted runs, safe to delete between updates."""
        names = set(list_child_names(self.spark, self.path)) - set(
            self._journal.read().get("runs", ())
        )
        return [
            f"{self.path}/{name}" for name in sorted(names) if name.startswith("run-")
        ]

    def repeated(self) -> DataFrame:
        """Return each repeated ``key`` as its SHA-256 digest, with its ``n_docs`` and ``keeper``."""
        return self._repeated(self._state["runs"]).drop("run", "change")

    def dedup(self, docs: DataFrame) -> DataFrame:
        """Drop lines with repeated keys from every document except the key's keeper.

        Adds ``n_lines``, ``n_dropped`` and ``kept_text``. The input ``text`` is preserved, so a
        later call on the same rows restores lines that are no longer repeated after deletes. Null
        or empty text counts as one empty line and is left unchanged, as is any row with a null id.
        """
        drop_positions = (
            self._with_keepers(self._suspects(docs))
            .filter("doc_id != keeper")
            .groupBy("row")
            .agg(flatten(collect_set("positions")).alias("positions"))
        )
        drop_lines_udf = arrow_udf(
            _drop_lines, "n_lines long, n_dropped long, kept_text string"
        )
        return with_lookup(
            docs, drop_positions, lambda match: drop_lines_udf(text(), match.positions)
        )

    def _update(self, docs: DataFrame, sign: int) -> None:
        if len(self._state["runs"]) >= MAX_RUNS:
            self.compact()
        previous_runs = self._state["runs"]
        run = _new_run_id()
        deltas = written_copy(
            self._lines(docs).select("key", "doc_id", lit(sign).alias("asked"))
        )
        references = self._read("references", previous_runs)
        if previous_runs:
            references = _filter_by_keys(
                references, written_copy(deltas.select("key").distinct())
            )
        ref_counts = written_copy(
            union_all([deltas, references])
            .fillna(0)
            .groupBy("key", "doc_id")
            .agg(
                F.sum("copies").alias("before"),
                greatest(F.sum("copies") + F.sum("asked"), lit(0)).alias("after"),
            )
        )
        changes = ref_counts.selectExpr("key", "doc_id", "after - before AS copies")
        self._write(changes.filter("copies != 0"), run, "references")

        n_docs_before = count_if(col("before") > 0)
        n_docs_after = count_if(col("after") > 0)
        was_repeated, is_repeated = (
            (n >= self.min_docs).cast("int") for n in (n_docs_before, n_docs_after)
        )
        counts = ref_counts.groupBy("key").agg(
            lit(len(previous_runs)).alias("run"),
            n_docs_after.alias("n_docs"),
            F.max(when(col("after") > 0, col("doc_id"))).alias("keeper"),
            (is_repeated - was_repeated).alias("change"),
        )
        self._write(
            counts.filter(f"n_docs >= {self.min_docs} OR change < 0"), run, "counts"
        )

        self._commit(
            runs=[*previous_runs, run], shards=self._update_filters(previous_runs, run)
        )

    def _commit(self, **changes: object) -> None:
        self._journal.commit(self._state | changes)
        self._state |= changes

    def _update_filters(self, previous_runs: list[str], run: str) -> int:
        """Insert newly repeated keys, delete those no longer repeated, and return the shard count."""
        repeated = self._repeated([*previous_runs, run])
        shards = max(
            self._state["shards"], 1 << (repeated.count() // SHARD_KEYS).bit_length()
        )
        change = when(col("run") == len(previous_runs), col("change")).otherwise(0)
        keys = repeated.select("key", change.alias("change")).union(
            self._read("counts", [run]).filter("change < 0").select("key", "change")
        )
        old_filters = self._read(
            "filters", previous_runs[-1:] if shards == self._state["shards"] else []
        )
        keys_by_shard = (
            keys.withColumns(_hash_and_shard(shards)).drop("key").groupBy("shard")
        )
        filters = keys_by_shard.cogroup(old_filters.groupBy("shard")).applyInArrow(
            _update_filter, _TABLES["filters"]
        )
        self._write(filters, run, "filters")
        return shards

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return candidate lines that match their shard's filter. May include false positives."""
        filters = self._read("filters", self._state["runs"][-1:])
        shards = max(self._state["shards"], 1)
        n_filters, total_bytes = filters.agg(
            count("*"), F.sum(octet_length("filter"))
        ).first()
        if not scaling.fits_broadcast(n_filters, total_bytes or 0):
            lines = self._lines(docs).withColumns(_hash_and_shard(shards))
            return _probe_shards(written_copy(lines), filters)
        filters_by_shard = {
            shard: CuckooFilter(filter_bytes)
            for shard, filter_bytes in filters.collect()
        }
        broadcast_filters = share(self.spark, filters_by_shard)
        min_chars = self.min_chars
        # Use one mapInArrow: two in the same stage would double the Python workers per executor.
        return keyed_texts(docs).mapInArrow(
            lambda batches: _probe_all_filters(
                _extract_line_keys(batches, min_chars), broadcast_filters.value, shards
            ),
            _LINES,
        )

    def _with_keepers(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that the counts confirm as repeated, with each key's ``keeper``.

        Hot keys are resolved with a broadcast join, so only the remaining lines are shuffled.
        """
        repeated = self.repeated()
        hot_keys = (
            repeated.orderBy(desc("n_docs"), "key").limit(COMMON_KEYS).drop("n_docs")
        )
        lines = written_copy(candidates.join(broadcast(hot_keys), "key", "left"))
        remaining = lines.filter("keeper IS NULL").drop("keeper")
        remaining = salted_join(remaining, repeated.drop("n_docs"), ["key"], "inner")
        return lines.filter("keeper IS NOT NULL").unionByName(remaining)

    def _lines(self, docs: DataFrame) -> DataFrame:
        return keyed_texts(docs).mapInArrow(
            partial(_extract_line_keys, min_chars=self.min_chars), _LINES
        )

    def _repeated(self, runs: list[str]) -> DataFrame:
        counts = self._read("counts", runs)
        latest = [
            max_by(name, "run").alias(name) for name in counts.drop("key").columns
        ]
        return counts.groupBy("key").agg(*latest).filter(col("n_docs") >= self.min_docs)

    def _read(self, table: str, runs: list[str]) -> DataFrame:
        paths = [f"{self.path}/{run}/{table}" for run in runs]
        return self.spark.read.schema(_TABLES[table]).parquet(*paths)

    def _write(self, rows: DataFrame, run: str, table: str) -> None:
        rows.write.parquet(f"{self.path}/{run}/{table}")


def _new_run_id() -> str:
    return f"run-{uuid.uuid4().hex}"


def _filter_by_keys(references: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``references`` with ``keys``, broadcasting a small key set to avoid a shuffle."""
    n_keys = keys.count()
    if scaling.fits_broadcast(n_keys, n_keys * hashlib.sha256().digest_size):
        return references.join(broadcast(keys), "key", "left_semi")
    return salted_join(references, keys, ["key"], "left_semi")


def _hash_and_shard(shards: int) -> dict[str, Column]:
    """Return columns for a key's hash (its first 60 bits) and its shard."""
    leading_bits = conv(substring(F.hex("key"), 1, 15), 16, 10).cast("long")
    return {"hash": leading_bits, "shard": leading_bits % shards}


def _probe_all_filters(
    batches: Iterable[pa.RecordBatch], filters: dict[int, CuckooFilter], shards: int
) -> Iterator[pa.RecordBatch]:
    """Keep the lines that match their shard's filter. Sharding mirrors ``_hash_and_shard``."""
    for lines in batches:
        hashes = binary_to_matrix(lines["key"], ">u8")[:, 0] >> 4
        match_mask = np.zeros(len(lines), bool)
        for shard, cuckoo in filters.items():
            in_shard = hashes % shards == shard
            match_mask[in_shard] = cuckoo.contains(hashes[in_shard])
        yield lines.filter(match_mask)


def _probe_shards(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Cogroup lines with their shard's filter and probe it, salting large or skewed shards."""
    part_counts = lines.groupBy("shard").agg(
        ceil(count("*") / PROBE_ROWS).alias("parts")
    )
    part_counts = broadcast_if_small(part_counts)
    salt = pmod(xxhash64("row", "key", spark_partition_id()), "parts")
    salted_lines = lines.join(part_counts, "shard").withColumn("part", salt)
    all_salts = expr("explode(sequence(0L, parts - 1))")
    replicated_filters = filters.join(part_counts, "shard").withColumn(
        "part", all_salts
    )
    cogrouped = salted_lines.groupBy("shard", "part").cogroup(
        replicated_filters.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(_probe_filter, _LINES)


def _probe_filter(lines: pa.Table, filters: pa.Table) -> pa.Table:
    match_mask = np.zeros(len(lines), bool)
    if len(filters):
        match_mask = CuckooFilter(filters["filter"][0].as_py()).contains(
            lines["hash"].to_numpy()
        )
    return lines.filter(match_mask).select(["row", "doc_id", "key", "positions"])


def _update_filter(keys: pa.Table, old: pa.Table) -> pa.Table:
    """Update a shard's filter in place. Build it from the exact keys if it is new or overflows."""
    if not len(keys):
        return old
    hashes = keys["hash"].to_numpy()
    changes = keys["change"].to_numpy()
    if len(old):
        cuckoo = CuckooFilter(old["filter"][0].as_py())
        cuckoo.delete(hashes[changes < 0])
    if not len(old) or not cuckoo.insert(hashes[changes > 0]):
        cuckoo = CuckooFilter.of(hashes[changes >= 0])
    return pa.table({"shard": keys["shard"][:1], "filter": [cuckoo.to_bytes()]})


def _extract_line_keys(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and key of at least ``min_chars``, with the key's line positions."""
    for batch in blocks(batches, "text", BLOCK_BYTES):
        positions = defaultdict(list)
        for row_index, body in enumerate(
            batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        ):
            for position, line in enumerate(body.lower().split(b"\n")):
                key = line.strip()
                if len(key.decode(errors="replace")) >= min_chars:
                    positions[row_index, hashlib.sha256(key).digest()].append(position)
        if positions:
            row_indices, keys = zip(*positions)
            lines = batch.select(["row", "doc_id"]).take(list(row_indices))
            lines = lines.append_column("key", pa.array(keys))
            line_numbers = pa.array(positions.values(), pa.list_(pa.int32()))
            yield lines.append_column("positions", line_numbers)


def _drop_lines(texts: pa.Array, positions: pa.Array) -> pa.Array:
    kept_texts, n_lines, n_dropped = [], [], []
    for body, drop_positions in zip(
        texts.cast(pa.binary()).to_pylist(), positions.to_pylist()
    ):
        n_lines.append((body or b"").count(b"\n") + 1)
        n_dropped.append(len(drop_positions or ()))
        if drop_positions:
            drop_set = set(drop_positions)
            body = b"\n".join(
                line for i, line in enumerate(body.split(b"\n")) if i not in drop_set
            )
        kept_texts.append(body)
    return pa.StructArray.from_arrays(
        [
            pa.array(n_lines),
            pa.array(n_dropped),
            pa.array(kept_texts, pa.binary()).cast(texts.type),
        ],
        ["n_lines", "n_dropped", "kept_text"],
    )
