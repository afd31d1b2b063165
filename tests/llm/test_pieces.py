"""Test the transducer against the SentencePiece library. Edge-case texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from liftledger.llm.pieces import decode_pieces, encode_pieces
from liftledger.llm.queries import default_model_path
from liftledger.llm.transducer import compile_model
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    make_df,
    edge_case_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "▁",
    "the",
    "ing",
    "a",
    "aa",
    ".",
    ",",
    "1",
    "é",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)
# Characters that normalization composes, decomposes, maps to spaces or drops; user-defined pieces.
NORMALIZATION_CHARS = [
    "e",
    "\u0301",
    "\u0323",
    "ﬁ",
    "Ａ",
    "½",
    "ｶ",
    "ﾞ",
    "ᄒ",
    "ᅡ",
    "ᆫ",
    "\xa0",
    "¨",
    "\x01",
    "𓀀",
]
USER_DEFINED = ["<sep>", "<sep>>", "ﬁ!", "▁<cls>", "ｶ"]


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(serialized):
    return SentencePieceProcessor(model_proto=serialized)


def test_token_ids_match_sentencepiece_for_arbitrary_text(serialized, library):
    model = compile_model(serialized)

    @settings(max_examples=1000, deadline=None, database=None)
    @given(TEXTS)
    def assert_ids_match(text):
        assert memoryview(model.encode(text)).cast("i").tolist() == library.encode(text)

    assert_ids_match()


@pytest.mark.parametrize("distinct_ranks", [3, 30_000])
def test_token_ids_match_sentencepiece_for_random_merge_order(
    serialized, distinct_ranks
):
    # Assign random ranks to the published pieces. Ranks can tie or put a piece before its parts.
    proto = ModelProto.FromString(serialized)
    rng = random.Random(0)
    for piece in proto.pieces:
        piece.score = (
            -rng.randrange(distinct_ranks) if piece.type == piece.NORMAL else 0
        )
    model = compile_model(proto.SerializeToString())
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    pieces = list(model.ids)
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=3))
        assert memoryview(model.encode(text)).cast("i").tolist() == library.encode(text)


def test_pretokenizes_text_into_words(serialized):
    segments = compile_model(serialized).stretch.findall(" One,  two.\nx².")
    assert segments == [" One", ",", "  two", ".", "\n", "x²."]


def test_unigram_segmentation_matches_sentencepiece(serialized):
    # No unigram model is available, so assign random scores to the published pieces.
    proto = ModelProto.FromString(serialized)
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    for piece in proto.pieces:
        piece.score = -rng.uniform(1, 12) if piece.type == piece.NORMAL else 0
    model = compile_model(proto.SerializeToString())
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in [
        "  Shortest   paths, in tropical semirings ",
        "naïve 𓀀 fallback\nline",
        "",
        " ",
    ]:
        assert memoryview(model.encode(text)).cast("i").tolist() == library.encode(text)

    proto.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(ValueError, match="boundaries"):
        compile_model(proto.SerializeToString())


def make_model_variant(serialized, model_type, byte_fallback, collapse_spaces):
    """Return the model with NFKC rules, synthetic user-defined pieces and random unigram scores."""
    proto = ModelProto.FromString(serialized)
    rng = random.Random(0)
    piece_cls = ModelProto.SentencePiece
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc")
    nfkc_proto = ModelProto.FromString(nfkc.serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = (
        nfkc_proto.normalizer_spec.precompiled_charsmap
    )
    proto.normalizer_spec.remove_extra_whitespaces = collapse_spaces
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    for piece in proto.pieces:
        if piece.type == piece_cls.NORMAL and model_type == TrainerSpec.UNIGRAM:
            piece.score = -rng.uniform(1, 12)
            piece.type = (
                piece_cls.UNUSED
                if len(set(piece.piece)) < len(piece.piece)
                else piece_cls.NORMAL
            )
        elif piece.type == piece_cls.BYTE and not byte_fallback:
            piece.type = piece_cls.CONTROL
    proto.pieces.extend(
        piece_cls(piece=piece, type=piece_cls.USER_DEFINED) for piece in USER_DEFINED
    )
    return proto.SerializeToString()


@pytest.mark.parametrize("model_type", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
@pytest.mark.parametrize(
    ("byte_fallback", "collapse_spaces"), [(True, False), (False, True)]
)
def test_normalization_and_special_pieces_match_sentencepiece(
    serialized, model_type, byte_fallback, collapse_spaces
):
    variant = make_model_variant(serialized, model_type, byte_fallback, collapse_spaces)
    model = compile_model(variant)
    library = SentencePieceProcessor(model_proto=variant)
    fragments = [*FRAGMENTS, *NORMALIZATION_CHARS, *USER_DEFINED, "!", ">", "<cls>"]
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(10)))
        assert memoryview(model.encode(text)).cast("i").tolist() == library.encode(
            text
        ), text


def test_lossy_model_flags_failed_round_trips(spark, serialized, tmp_path):
    variant = make_model_variant(
        serialized, TrainerSpec.UNIGRAM, byte_fallback=False, collapse_spaces=True
    )
    (path := tmp_path / "lossy.model").write_bytes(variant)
    library = SentencePieceProcessor(model_proto=variant)
    texts = ["a<sep>b", "ﬁne  Ａ", "𓀀𓀀 x"]
    encoded = encode_pieces(documents(spark, enumerate(texts)), str(path))
    rows = sorted(decode_pieces(encoded, str(path)).collect())
    assert [row.token_ids for row in rows] == library.encode(texts)
    assert [row.text for row in rows] == library.decode(library.encode(texts))
    assert [row.round_trip for row in rows] == [True, False, False]


def test_document_encode_decode_round_trip(spark, sample_dir, library):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    rows = [*enumerate([*texts, " " * 5000, "a ▁ b"]), *edge_case_rows()]
    encoded = encode_pieces(documents(spark, rows), default_model_path())
    decoded = decode_pieces(
        encoded.withColumn("original", encoded.text), default_model_path()
    )
    result = decoded.toArrow().to_pylist()
    assert len(result) == len(rows)
    for row in result:
        expected_ids = (
            None if row["original"] is None else library.encode(row["original"])
        )
        assert (row["token_ids"], row["n_tokens"]) == (
            expected_ids,
            len(expected_ids or ()),
        )
        assert (
            row["round_trip"]
            == (row["text"] == row["original"])
            == (row["original"] != "a ▁ b")
        )
    assert_extras_pass_through(decoded)


def test_decodes_special_and_invalid_token_ids(spark, library):
    space_id = library.piece_to_id("<0x20>")
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        [],
        [1, *library.encode("hi there"), 2],
        [space_id, lead_byte_id],
        [300, 0, 300],
        [0],
    ]
    expected = [*map(library.decode, sequences), library.decode([300, 0, 0]), None]
    rows = enumerate([*sequences, [300, None, 99_999], None])
    decoded = decode_pieces(
        make_df(spark, rows, "n int, token_ids array<int>"), default_model_path()
    )
    assert [row.text for row in sorted(decoded.collect())] == expected


def test_empty_input_returns_no_rows(spark):
    assert not encode_pieces(documents(spark, []), default_model_path()).collect()
