"""Compute digests of texts that are too large for a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(
    chunks: DataFrame, key: str, order_by: str, separator: str
) -> DataFrame:
    """Compute the SHA-256 of each key's non-null ``text`` values, joined in ``order_by`` order.

    Hashing is sequential, so each key is processed by one task, streaming a few chunks at a time.
    """

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key], batch["text"].to_pylist())
        )
        for key_value, group in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for idx, text in enumerate(text for _, text in group if text is not None):
                digest.update((separator + text if idx else text).encode())
            yield pa.record_batch(
                {key: pa.repeat(key_value, 1), "text": [digest.hexdigest()]}
            )

    ordered = (
        chunks.repartition(key).sortWithinPartitions(key, order_by).select(key, "text")
    )
    return ordered.mapInArrow(hash_partition, ordered.schema).toDF(key, "sha256")
