"""Test the reconstructed tokenizer for round trips and for parity with the ``sentencepiece`` library on full texts."""

import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from snapledger.llm.piece_coding import PieceCodec, decode_pieces, encode_pieces
from snapledger.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
    read_model,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    add_dirty_rows_and_columns,
)

EDGE_CASE_FRAGMENTS = [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "  ",
    " " * 15,
    "ab",
    "the",
    *" \n\tab7éﬁＡ🦩",
]


@pytest.fixture(scope="module")
def model(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "set TOKENIZER_DIR to the folder that holds the SentencePiece model"
        )
    return read_model(spark)


@pytest.fixture(scope="module")
def codecs(model):
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


def encode_protobuf_message(*fields):
    """Serialize (field number, value) pairs as a protobuf message."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        is_float = isinstance(value, float)
        return (
            encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
            if is_float
            else encode_varint(field_number << 3) + encode_varint(value)
        )

    return b"".join(encode_field(*field) for field in fields)


def build_small_model(algorithm, byte_fallback, normalizer_spec):
    """Build a small serialized SentencePiece model with a fixed vocabulary and random scores."""
    rng = random.Random(0)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    vocab = [*"▁abthefi<>0x41", "ab", "ba", "▁a", "▁ab", "th", "the"]
    pieces += [(text, -rng.uniform(1, 9), NORMAL) for text in vocab]
    piece_fields = [
        (1, encode_protobuf_message((1, text.encode()), (2, score), (3, piece_type)))
        for text, score, piece_type in pieces
    ]
    return encode_protobuf_message(
        *piece_fields,
        (2, encode_protobuf_message((3, algorithm), (35, byte_fallback))),
        (3, normalizer_spec),
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "▁"]), max_size=30).map(
            "".join
        ),
        max_size=8,
    )
)
def test_encoding_and_decoding_arbitrary_text_matches_sentencepiece(codecs, texts):
    codec, reference = codecs
    ids, parity = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert parity.all()
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31999), max_size=12), max_size=6
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codecs, id_lists):
    codec, reference = codecs
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode([ids])[0] for ids in id_lists]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [0, 1])
@pytest.mark.parametrize("normalizer", ["squeezing", "no prefix", "nfkc"])
def test_other_model_configurations_match_sentencepiece(
    algorithm, byte_fallback, normalizer
):
    spec_factories = {
        "squeezing": lambda: b"",
        "no prefix": lambda: encode_protobuf_message((3, 0), (4, 0)),
        "nfkc": lambda: SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        + encode_protobuf_message((3, 1), (4, 1), (5, 1)),
    }
    model_proto = build_small_model(
        algorithm, byte_fallback, spec_factories[normalizer]()
    )
    rng = random.Random(1)
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(300)
    ]
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert parity.all()
    assert codec.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


def test_parity_check_detects_missing_merges(model, monkeypatch):
    original_merges = PieceModel._merges
    monkeypatch.setattr(
        PieceModel,
        "_merges",
        lambda self: [
            pair for pair in original_merges(self) if "z" not in "".join(pair)
        ],
    )
    assert PieceCodec(model).encode(pa.array(["the horse", "the zebra", ""]))[
        1
    ].tolist() == [True, False, True]


def test_corpus_encode_decode_round_trip(spark, model, codecs):
    texts = make_edge_case_texts()
    encoded_df = encode_pieces(make_documents_df(spark, texts), model)
    expected = {doc_id: codecs[1].encode(text or "") for doc_id, text in texts.items()}
    assert collect_by_id(encoded_df) == {
        doc_id: (ids, len(ids), True, True) for doc_id, ids in expected.items()
    }
    assert collect_by_id(decode_pieces(encoded_df, model)) == {
        doc_id: (text or "",) for doc_id, text in texts.items()
    }


def test_rows_are_encoded_and_decoded_independently(spark, model):
    docs = add_dirty_rows_and_columns(make_documents_df(spark, {1: "a ▁ b"}))
    assert [row.round_trip for row in encode_pieces(docs, model).collect()] == [
        False
    ] * 3
    assert decode_pieces(encode_pieces(docs.limit(0), model), model).collect() == []
    token_rows = [
        (1, None),
        (2, [264, None]),
        (3, [32000]),
        (4, [-1]),
        (5, []),
        (6, [1, 264, 2]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(token_rows, "doc_id long, token_ids array<int>").coalesce(
            1
        ),
        model,
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        None,
        None,
        None,
        "",
        "a",
    ]


@pytest.mark.parametrize(
    "content", [b"", b"made up, and no model", build_small_model(3, 0, b"")]
)
def test_rejects_invalid_or_unsupported_model_file(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)
