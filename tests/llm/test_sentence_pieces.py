"""Tests that encoding distinct words matches SentencePiece's full-text encoding."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tallyworks.llm.piece_model import PieceModel
from tallyworks.llm.queries import sentence_piece_round_trip
from tallyworks.llm.sentence_pieces import decode_pieces
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=str(piece_model))


@pytest.fixture(scope="module")
def model(piece_model):
    return PieceModel(piece_model)


def digest(text):
    return sha256(text.encode()).hexdigest()


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*" ▁\n\r\t\x00;aé\U0001f9ec", " " * 9, "the", "<s>"]),
        max_size=14,
    ).map("".join)
)
def test_pieces_do_not_cross_word_boundaries(model, library, text):
    words = model.marked_words(pa.array([text])).tokens.to_pylist()
    assert [
        token_id for word in words for token_id in model.word_processor.encode(word)
    ] == library.encode(text)


def test_decode_handles_null_arrays_and_ids(spark, piece_model, library):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, *library.encode("a b")],)], "ids array<int>"
    )
    assert_same_rows(
        decode_pieces(df, piece_model).select("decoded"), [("",), ("",), ("a b",)]
    )


def test_rejects_model_with_multi_word_pieces(piece_model, tmp_path):
    # Append a synthetic piece in the model file's protobuf wire format.
    piece = "of▁the".encode()
    (tmp_path / "model").write_bytes(
        piece_model.read_bytes()
        + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)])
        + piece
    )
    with pytest.raises(ValueError, match="crosses"):
        PieceModel(tmp_path / "model")
