"""Helpers to prepare documents for an operator and join its results back to the input rows."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long")


def text() -> Column:
    """Return the ``text`` column cast to string, so that an all-null column is typed too."""
    return col("text").cast("string")


def row_key() -> Column:
    """Return a 16-byte join key hashed from a document's id and text.

    Unlike ``doc_id``, the key is never null and distinguishes different texts that share an id.
    """
    hash_input = concat_ws(":", coalesce(doc_id().cast("string"), lit("")), text())
    return substring(unhex(sha2(hash_input, 256)), 1, 16)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key, ``doc_id`` and ``text`` of documents with a non-null id."""
    return docs.filter(doc_id().isNotNull()).select(
        row_key().alias("row"), doc_id().alias("doc_id"), text().alias("text")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_name = _unique_column_name()
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup(
    docs: DataFrame, lookup: DataFrame, project: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``lookup`` on the row key and add the fields of ``project(match)`` as columns.

    ``lookup`` must have at most one row per ``row`` key. ``match`` is the matching row as a struct,
    or null for an unmatched document.
    """
    join_key = _unique_column_name()
    match_name = _unique_column_name()
    lookup_structs = lookup.select(
        col("row").alias(join_key),
        struct(*lookup.drop("row").columns).alias(match_name),
    )
    joined = docs.withColumn(join_key, row_key()).join(lookup_structs, join_key, "left")
    return with_struct_fields(joined, project(col(match_name))).drop(
        join_key, match_name
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object, even in a process that cannot import this library."""

    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def _unique_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
