"""Predefined corpus reports. Each applies one operator to a full table in a data directory.

Text outputs are reported as SHA-256 digests so that runs are easy to compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    first,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from liftledger.llm.chat import format_pages, extract_loss_texts, with_formatted_text
from liftledger.llm.chat_template import ChatTemplate
from liftledger.llm.conversation_repair import (
    repair_conversations,
    repaired_turns,
    summarise_repairs,
)
from liftledger.llm.decontamination import find_contamination
from liftledger.llm.digests import joined_sha256
from liftledger.llm.identifiers import IDENTIFIERS
from liftledger.llm.lexical_search import LexicalIndex
from liftledger.llm.licenses import scan_licenses
from liftledger.llm.line_dedup import dedup_lines
from liftledger.llm.near_dedup import near_duplicates
from liftledger.llm.pieces import encode_pieces
from liftledger.llm.pii import sanitise
from liftledger.llm.secret_ledger import scan_secrets
from liftledger.llm.secret_rules import GENERIC_RULES
from liftledger.llm.substring_dedup import dedup_substrings
from liftledger.llm.top_k import quantize, top_k
from liftledger.llm.toxicity import ToxicityModel, fit_toxicity
from liftledger.scaling import join_null_safe


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the URI of the 32,000-piece model in a local directory (default: TOKENIZER_DIR)."""
    model_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]).absolute()
    return (model_dir / "piece_bpe_32k.model").as_uri()


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the training split of the labels in ``data_dir``."""
    return fit_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out()))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document fall in benchmark 10-grams, and which items match."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the last one."""
    return dedup_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("kept_text")).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the identifiers in each document and the terms that would disclose them."""
    return sanitise(table(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_summary_columns(
            "spans", [identifier.kind for identifier in IDENTIFIERS]
        ),
        _sha256(col("sanitised_text")).alias("sanitised_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts for each generic kind."""
    return scan_secrets(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *_span_summary_columns("findings", [rule.kind for rule in GENERIC_RULES]),
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item by lexical search score."""
    index = LexicalIndex.build(table(spark, data_dir, "documents"))
    return index.search(table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping only the first occurrence of each."""
    single_spaced = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return dedup_substrings(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document."""
    scanned = scan_licenses(table(spark, data_dir, "documents"))
    license_names = array_join("licenses.license", ",")
    return scanned.select("doc_id", "license", "dice", license_names.alias("licenses"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token IDs and whether they decode to its text."""
    encoded = encode_pieces(table(spark, data_dir, "documents"), default_model_path())
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one kept from each cluster."""
    clusters = near_duplicates(table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity_model(spark, docs, data_dir).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("vector", quantize(col("embedding")))
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors)


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse the output, and summarise the recovered turns and loss text.

    Pages are parsed independently. Only the two texts to hash are concatenated per conversation.
    """
    formatted = col("formatted")
    missing_prefix = when(col("opens"), "").otherwise(template.opening)
    parsed_pages = with_formatted_text(format_pages(turns, template)).withColumns(
        {
            "turns": template.parse(concat(missing_prefix, formatted)),
            "loss_text": array_join(
                extract_loss_texts(formatted, col("loss_spans")), ""
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    page_texts = struct("page", array_join(lines, "").alias("listing"), "loss_text")
    conversations = parsed_pages.groupBy("conv_id", "valid", "complete").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("loss_text")).alias("loss_chars"),
        F.sum(length(formatted)).alias("formatted_chars"),
        sort_array(collect_list(page_texts)).alias("pages"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        _sha256(array_join("pages.listing", "")).alias("turns_sha256"),
        "loss_chars",
        _sha256(array_join("pages.loss_text", "")).alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "complete",
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """Repair conversations and summarise the errors, edits and ``role:text`` lines of each."""
    repairs = repair_conversations(turns)
    lines = transform(
        repaired_turns(), lambda turn: concat_ws(":", turn.role, turn.text)
    )
    transcript = array_join(lines, "\n")
    digest_col = "repaired_sha256"
    unpaged = summarise_repairs(
        repairs.whole, first(_sha256(transcript)).alias(digest_col)
    )
    pages = repairs.paged.select(
        "conv_id", "page", nullif(transcript, lit("")).alias("text")
    )
    digests = joined_sha256(pages, "conv_id", "page", "\n").toDF("conv_id", digest_col)
    return unpaged.unionByName(
        join_null_safe(summarise_repairs(repairs.paged), digests, ["conv_id"])
    )


def _span_summary_columns(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    """Build a span count for each of ``kinds``, a digest of those spans and a list of all spans."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(entries, ",")

    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _sha256(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    ]


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
