"""Encode documents as SentencePiece token IDs and decode them back to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from liftledger.llm.arrays import slice_by_weight, slice_by_bytes
from liftledger.llm.frames import share, text, with_struct_fields
from liftledger.llm.transducer import PieceTransducer, compile_model
from liftledger.llm.words import BLOCK_BYTES
from liftledger.scaling import BROADCAST_BYTES
from liftledger.sources.files import read_bytes


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    IDs match the SentencePiece library's, without BOS/EOS tokens; literal BOS/EOS strings in the
    input are treated as plain text. A round trip fails only where the model is lossy: text changed
    by normalisation, such as a literal "▁", or an unknown character without byte fallback.
    Empty text yields an empty array, and null text yields null IDs and 0 tokens.

    ``model_path`` points to a unigram or BPE model on any file system Spark can read. No shuffle is
    required. Each text and its IDs must fit in a single task's memory.
    """
    model_bc = _broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _encode(model_bc.value, texts[rows])
                for rows in slice_by_bytes(texts, BLOCK_BYTES)
            ]
        )

    return with_struct_fields(docs, encode(text()))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    BOS/EOS tokens produce no output. Null and out-of-vocabulary IDs decode to the unknown token,
    invalid UTF-8 bytes decode to U+FFFD, and a null array yields null text.
    """
    model_bc = _broadcast_model(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        sizes = ids.value_lengths().fill_null(0).to_numpy() + 1
        return pa.concat_arrays(
            [
                _decode(model_bc.value, ids[rows])
                for rows in slice_by_weight(sizes, BLOCK_BYTES)
            ]
        )

    return encoded.withColumn("text", decode(col("token_ids").cast("array<int>")))


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    return share(
        spark, compile_model(read_bytes(spark, model_path, limit=BROADCAST_BYTES))
    )


def _encode(model: PieceTransducer, texts: pa.Array) -> pa.Array:
    packed_ids = [model.encode(doc_text or "") for doc_text in texts.to_pylist()]
    token_counts = np.array([len(ids) // 4 for ids in packed_ids], np.int64)
    ids = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(token_counts)),
        np.frombuffer(b"".join(packed_ids), np.int32),
        mask=texts.is_null(),
    )
    round_trip = pc.equal(_decode(model, ids), texts).fill_null(True)
    return pa.StructArray.from_arrays(
        [ids, token_counts, round_trip], ["token_ids", "n_tokens", "round_trip"]
    )


def _decode(model: PieceTransducer, token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    offsets = np.append(0, np.cumsum(token_ids.value_lengths().fill_null(0)))
    pieces = pa.array(model.surfaces).take(ids)
    surfaces = pa.ListArray.from_arrays(offsets, pieces, mask=token_ids.is_null())
    texts = []
    for text_bytes, start in zip(
        pc.binary_join(surfaces, b"").to_pylist(), offsets.tolist()
    ):
        if text_bytes and text_bytes.startswith(b" "):
            first_id = next(
                token_id for token_id in ids[start:] if model.surfaces[token_id]
            )
            if first_id not in (model.byte_ids[ord(" ")], model.unknown_id):
                text_bytes = text_bytes[len(model.normaliser.dummy_prefix) :]
        texts.append(
            None if text_bytes is None else text_bytes.decode(errors="replace")
        )
    return pa.array(texts, pa.string())
