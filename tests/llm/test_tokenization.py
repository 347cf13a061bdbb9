from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contractflow.llm import piece_model, queries
from contractflow.llm.piece_model import PieceModel
from contractflow.llm.tokenization import DEFAULT_MODEL, PieceCodec
from contractflow.runtime import create_local_df
from tests.llm.corpora import make_docs_df, make_edge_case_docs, read_stored_docs

BPE_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
FRAGMENTS = [
    " ",
    "  ",
    " " * 13,
    "\n",
    "\t",
    "a",
    "aba",
    "the",
    "ing",
    "é",
    "ﬁ",
    "世",
    "\U0001f9ff",
    "<s>",
    "<0x41>",
    "7",
]
TEXTS = [
    "".join(random.Random(seed).choices([*FRAGMENTS, "[tag]"], k=seed % 25))
    for seed in range(300)
]


def field(number: int, value: bytes) -> bytes:
    """Encode a length-delimited protobuf field, always writing the length as a three-byte varint."""
    return (
        bytes(
            [
                number * 8 + 2,
                len(value) & 127 | 128,
                len(value) >> 7 & 127 | 128,
                len(value) >> 14,
            ]
        )
        + value
    )


def build_unigram_model(byte_fallback: bool, *extra_pieces: str) -> bytes:
    """Build a serialized unigram model with synthetic pieces and scores and SentencePiece's default normalizer."""
    normal_pieces = [
        "▁",
        "a",
        "b",
        "ab",
        "ba",
        "▁a",
        "▁the",
        "t",
        "h",
        "e",
        "he",
        "i",
        "n",
        "g",
        "ing",
        "f",
        "<",
        "s",
        *extra_pieces,
    ]
    pieces = [
        ("<unk>", 0, piece_model.UNKNOWN),
        ("<s>", 0, piece_model.CONTROL),
        ("</s>", 0, piece_model.CONTROL),
    ]
    pieces += [("[tag]", 0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [
        (text, -2 - 5 * random.Random(text).random(), piece_model.NORMAL)
        for text in normal_pieces
    ]
    serialized_pieces = b"".join(
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in pieces
    )
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return (
        normalizer.serialized_model_proto()
        + serialized_pieces
        + field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    )


MODELS = {
    "bpe": BPE_FILE.read_bytes,
    "unigram with bytes": lambda: build_unigram_model(True),
    "unigram with unknowns and pieces across words": lambda: build_unigram_model(
        False, "e▁a"
    ),
}


@pytest.fixture(scope="module")
def rebuilt():
    model = PieceModel.parse(BPE_FILE.read_bytes())
    return (
        model.normalizer(),
        model.tokenizer(),
        sentencepiece.SentencePieceProcessor(model_file=str(BPE_FILE)),
    )


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([*FRAGMENTS, "▁"]) | st.text(max_size=4)).map("".join))
def test_rebuilt_model_matches_sentencepiece(rebuilt, text):
    normalizer, tokenizer, reference = rebuilt
    ids = tokenizer.encode(normalizer.normalize_str(text)).ids
    assert ids == reference.encode(text)
    assert tokenizer.decode(ids) == reference.decode(ids)


@pytest.mark.parametrize("name", MODELS)
def test_codec_columns_match_sentencepiece_on_full_texts(spark, tmp_path, name):
    (model_path := tmp_path / "pieces.model").write_bytes(MODELS[name]())
    codec = PieceCodec.load(str(model_path))
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    text_col = F.col("text")
    docs = make_docs_df(spark, [*enumerate(TEXTS), *make_edge_case_docs()]).coalesce(1)
    result_cols = (
        codec.encode(text_col),
        codec.count(text_col),
        codec.decode(codec.encode(text_col)),
        codec.encode_and_verify(text_col),
    )
    for input_text, ids, count, decoded, verified in docs.select(
        text_col, *result_cols
    ).collect():
        assert ids == verified.ids == reference.encode(input_text or "")
        assert count == len(ids)
        assert decoded == reference.decode(ids)
        assert (verified.parity, verified.round_trip) == (
            True,
            decoded == (input_text or ""),
        )


def test_parity_check_fails_for_mismatched_model(spark, tmp_path):
    (model_path := tmp_path / "pieces.model").write_bytes(build_unigram_model(True))
    codec = PieceCodec.load(str(model_path))
    mismatched = PieceCodec(
        **vars(codec) | {"model_file": build_unigram_model(True, "▁fig")}
    )
    parity_col = mismatched.encode_and_verify(F.col("text")).parity
    parity_df = make_docs_df(spark, [(1, "the fig"), (2, "the hen")]).select(
        "doc_id", parity_col
    )
    assert dict(parity_df.collect()) == {1: False, 2: True}


def test_decode_handles_invalid_and_special_token_ids(spark):
    rows = [
        ([1, 22557, None, -3, 99_999, 2],),
        (None,),
        ([],),
        ([0],),
        ([3 + byte for byte in b"\xe4\xb8!"],),
    ]
    decoded_df = (
        create_local_df(spark, rows, "ids array<int>")
        .coalesce(1)
        .select(PieceCodec.load().decode(F.col("ids")))
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "Hello",
        "",
        "",
        "⁇ ",
        "\ufffd\ufffd!",
    ]


def test_rejects_invalid_or_unsupported_model_files():
    word_model = build_unigram_model(True) + field(2, b"\x18\x03")
    for data in (b"", b"not a model", BPE_FILE.read_bytes()[:1001], word_model):
        with pytest.raises(ValueError):
            PieceModel.parse(data)


def test_empty_table(spark):
    assert (
        not make_docs_df(spark, [])
        .select(PieceCodec.load().encode(F.col("text")))
        .collect()
    )


def test_query_encodes_every_document(spark, small_dir, rebuilt):
    rows = queries.piece_tokens(spark, small_dir).collect()
    expected = {
        doc_id: rebuilt[2].encode(text) for doc_id, text in read_stored_docs(small_dir)
    }
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(
        row.parity and row.round_trip and row.n_tokens == len(row.token_ids)
        for row in rows
    )
