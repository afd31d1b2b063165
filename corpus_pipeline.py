"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
Null and empty texts are treated as clean and pass every stage, and empty input gives empty output.
Each text is held in a single task's memory, however long it is. Extra columns pass through whatever
their names, except that the last stage overwrites ``token_ids``, ``n_tokens`` and ``round_trip``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    md5,
    row_number,
    struct,
    to_json,
    when,
)

from liftledger.llm.decontamination import find_contamination
from liftledger.llm.line_dedup import dedup_lines
from liftledger.llm.near_dedup import near_duplicates
from liftledger.llm.pieces import encode_pieces
from liftledger.llm.queries import default_model_path, table, toxicity_model
from liftledger.scaling import recorded_steps, written_copy


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained with weak supervision and ``labels``."""
    scored_df = toxicity_model(spark, docs, sf_dir).score(_pack_columns(docs))
    return _unpack_columns(scored_df.filter("predicted = 0"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text and update ``n_chars``."""
    cleaned_df = dedup_lines(_pack_columns(docs)).withColumn("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        length = when(col("n_dropped") > 0, length).otherwise(col("others.n_chars"))
        cleaned_df = cleaned_df.withColumn(
            "others", col("others").withField("n_chars", length)
        )
    return _unpack_columns(cleaned_df, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id``."""
    deduped_df = near_duplicates(_pack_columns(docs)).filter("kept")
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    # Unique ids rule out duplicate rows, so the extra shuffle of the texts can be skipped.
    if row_count > distinct_id_count:
        window = Window.partitionBy("doc_id", md5("text")).orderBy(to_json("others"))
        deduped_df = deduped_df.withColumn("copy", row_number().over(window)).filter(
            "copy = 1"
        )
    return _unpack_columns(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    flagged_df = find_contamination(
        _pack_columns(docs), table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece token ids, with a round-trip decoding check."""
    return encode_pieces(docs, default_model_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output before the next stage reads it.

    Once a stage's output is written, its intermediate results and the previous output are deleted.
    """
    docs = table(spark, sf_dir, "documents")
    with recorded_steps() as steps:
        for _, stage in STAGES:
            docs = written_copy(stage(spark, docs, sf_dir))
            steps.release(keep=1)
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so that operator outputs cannot overwrite them."""
    passthrough_cols = (_quoted_col(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(
        *map(_quoted_col, original_df.columns)
    )


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
