"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that may collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "label",
    "kept_text",
    "score",
    "spans",
    "hits",
    "term",
    "odd.name",
)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    docs_df = make_df(spark, rows, "doc_id long, text string")
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_extras_pass_through(result: DataFrame, but: Sequence[str] = ()) -> None:
    assert len(set(result.columns)) == len(result.columns)
    first_row = result.first()
    assert all(
        first_row[name] == "mine" for name in CONFLICTING_COLUMNS if name not in but
    )


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, and null and duplicate ids."""
    duplicate_text = " ".join(random_words(-1, 40))
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "Émile ÉMILE émile 😀 x\x00y",
        "x" * 300_000,
    ]
    return [
        *enumerate([*texts, " ".join(random_words(-2, 60_000))], first_id),
        (None, duplicate_text),
        (None, None),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (2**63 - 1, " ".join(random_words(-3, 30))),
        (2**63 - 1, " ".join(random_words(-4, 30))),
    ]
