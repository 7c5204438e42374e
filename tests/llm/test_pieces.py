"""Parity tests of the reconstructed tokenizer against the sentencepiece library, on full texts."""

import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer

from panelcast.llm import piece_model, queries
from panelcast.llm.character_map import CharacterMap
from panelcast.llm.piece_model import SentencePieceModel
from panelcast.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from tests.llm.support import (
    index_by_key,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "\n",
    "▁",
    "a",
    "b",
    "ab",
    "the",
    "<s>",
    "<unk>",
    "Á",
    "é",
    "梦",
    "🜚",
    "\0",
    "7",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=6,
)
# Synthetic markup pieces, and characters that NFKC normalizes alone or combined with the following characters.
MARKUP = ["<b>", "<b><i>", "＜ｘ＞", "▁<p>", "\n\n"]
NORMALIZATION_CHARS = [
    "ａ",
    "ﬁ",
    "②",
    "ｶ",
    "ﾞ",
    "\u0301",
    "e",
    "\u1100",
    "\u1161",
    "\u11a8",
    "\u200b",
    "\xa0",
    "\x01",
    "¨",
]
MARKUP_TEXTS = st.lists(
    st.lists(st.sampled_from([*MARKUP, *NORMALIZATION_CHARS, *FRAGMENTS, "<p>"])).map(
        "".join
    ),
    min_size=1,
)


def encode_varint(value):
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def field(field_number, value):
    """Serialize an integer, float or bytes value as a protobuf field."""
    if isinstance(value, float):
        return bytes([field_number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return bytes([field_number << 3 | 2]) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def build_unigram_model(byte_fallback, remove_extra_whitespaces, extra_pieces=()):
    """Build a serialized unigram model from a small hardcoded vocabulary."""
    scores = {
        "▁": -2.13,
        "a": -3.07,
        "b": -3.41,
        "▁a": -4.9,
        "ab": -3.59,
        "▁ab": -7.3,
        "ba": -2.77,
        "é": -5.0,
    }
    pieces = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        ("<s>", 0.0, piece_model.CONTROL),
        *extra_pieces,
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, score, piece_model.NORMAL) for text, score in scores.items()]
    piece_fields = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return (
        b"".join(piece_fields)
        + field(2, field(35, byte_fallback))
        + field(3, field(4, remove_extra_whitespaces))
    )


def character_map(rule_name):
    """Return the character map of a built-in sentencepiece normalization rule."""
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    return SentencePieceModel.parse(
        build_unigram_model(0, 1) + field(3, normalizer_spec)
    ).character_map


@pytest.fixture(
    scope="module",
    params=["unigram", "unigram nmt_nfkc", "merges", "merges nmt_nfkc_cf"],
)
def marked_codec(request, tmp_path_factory):
    """Return a codec with ``MARKUP`` as user-defined pieces and the requested character map, if any."""
    algorithm, _, rule_name = request.param.partition(" ")
    unigram_model = build_unigram_model(1, 0, [("aa", -0.1, piece_model.UNUSED)])
    model = (
        unigram_model
        if algorithm == "unigram"
        else Path(
            os.environ["TOKENIZER_DIR"], queries.TOKENIZER_MODEL_FILE
        ).read_bytes()
    )
    model += b"".join(
        field(1, field(1, text.encode()) + field(3, piece_model.USER_DEFINED))
        for text in MARKUP
    )
    path = tmp_path_factory.mktemp("models") / "marked.model"
    path.write_bytes(
        model
        + (
            field(3, field(2, character_map(rule_name)) + field(4, 1))
            if rule_name
            else b""
        )
    )
    return SentencePieceCodec.load(str(path))


@pytest.fixture(scope="module")
def codec():
    return queries.load_default_codec()


@pytest.fixture(scope="module", params=[(True, False), (False, True)])
def unigram_codec(request, tmp_path_factory):
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(build_unigram_model(*request.param))
    return SentencePieceCodec.load(str(path))


@settings(deadline=None, max_examples=300, derandomize=True)
@given(TEXTS)
def test_bpe_ids_match_sentencepiece(codec, texts):
    ids, parity = codec.encode(pa.array(texts), 2)
    assert ids.to_pylist() == codec.native.encode(texts) and parity.all()
    assert ids.to_pylist() == [codec.tokenizer.encode(text).ids for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]
    assert codec.decode(ids).to_pylist() == codec.tokenizer.decode_batch(
        ids.to_pylist()
    )


def test_unigram_ids_match_sentencepiece(unigram_codec):
    texts = [
        "",
        " ",
        "ab",
        "aba bab",
        "  a   b ",
        "abba é\nx",
        "<s>a<unk>",
        "梦梦 a▁b",
        "baab  ",
    ]
    ids, parity = unigram_codec.encode(pa.array(texts), 2)
    assert ids.to_pylist() == unigram_codec.native.encode(texts) and parity.all()
    assert unigram_codec.decode(ids).to_pylist() == [
        unigram_codec.native.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=200, derandomize=True)
@given(MARKUP_TEXTS)
def test_ids_match_sentencepiece_with_character_maps_and_user_defined_pieces(
    marked_codec, texts
):
    ids, parity = marked_codec.encode(pa.array(texts), 2)
    assert ids.to_pylist() == marked_codec.native.encode(texts) and parity.all()


def test_character_maps_and_user_defined_pieces_work_on_executors(spark, marked_codec):
    texts = ["ａ\u0301b<b>＜ｘ＞ <p>ab", ""]
    encoded_df = encode_pieces(
        create_documents_df(spark, enumerate(texts)), marked_codec
    )
    actual = (
        decode_pieces(encoded_df, marked_codec).select("token_ids", "decoded").collect()
    )
    assert actual == [
        (ids, marked_codec.native.decode(ids))
        for ids in marked_codec.native.encode(texts)
    ]


def test_character_map_applies_longest_match_and_preserves_protected_text():
    char_map = CharacterMap(character_map("nfkc"), ["＜ｘ＞"])
    assert char_map.rewrite("ａ\u0301 ②\u0301 ﬁ＜ｘ＞ｘ\0") == "á 2\u0301 fi＜ｘ＞x\0"
    with pytest.raises(ValueError):
        CharacterMap(character_map("nfkc")[:1000])


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999)))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        codec.native.decode(ids)
    ]


def test_parity_check_flags_tokenizer_mismatch(codec):
    mismatched_codec = queries.load_default_codec()
    mismatched_codec.tokenizer.model.byte_fallback = False
    assert mismatched_codec.encode(pa.array(["plain words", "a rare 🜚 sign"]), 2)[
        1
    ].tolist() == [True, False]


def test_rejects_corrupt_and_unsupported_models():
    valid_model = Path(
        os.environ["TOKENIZER_DIR"], queries.TOKENIZER_MODEL_FILE
    ).read_bytes()
    unused_piece = field(1, field(1, b"<b>") + field(3, piece_model.UNUSED))
    whitespace_as_suffix = field(2, field(piece_model.WHITESPACE_AS_SUFFIX, 1))
    for serialized in (
        b"",
        b"\xff" * 20,
        valid_model[:1001],
        valid_model + unused_piece,
        valid_model + whitespace_as_suffix,
    ):
        with pytest.raises(ValueError):
            SentencePieceModel.parse(serialized)


def test_document_encoding_matches_sentencepiece(spark, small_data, codec):
    actual = index_by_key(queries.sentence_pieces(spark, small_data))
    expected_ids = {
        doc["doc_id"]: codec.native.encode(doc["text"])
        for doc in read_table_rows(small_data, "documents")
    }
    assert actual == {
        doc_id: (doc_id, token_ids, len(token_ids), True, True)
        for doc_id, token_ids in expected_ids.items()
    }


def test_edge_case_rows_round_trip(spark, codec):
    texts = [None, "", " ", "<s>", "<s>", generate_text(1, 300_000), "x" * 50_000]
    encoded_df = encode_pieces(
        with_clashing_columns(
            create_documents_df(spark, [(None, text) for text in texts])
        ),
        codec,
    )
    actual = (
        decode_pieces(encoded_df, codec)
        .select("decoded", "parity", "round_trip")
        .collect()
    )
    assert actual == [(text or "", True, True) for text in texts]
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), codec), codec
        ).collect()
        == []
    )


def test_invalid_bytes_and_ids_decode_to_placeholders(spark, codec):
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert (
        decode_pieces(encode_pieces(invalid_utf8_df, codec), codec).first().decoded
        == "a�"
    )
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 2**40],)], "token_ids array<long>"
    )
    assert [row.decoded for row in decode_pieces(invalid_ids_df, codec).collect()] == [
        "",
        " ⁇ " * 3,
    ]
