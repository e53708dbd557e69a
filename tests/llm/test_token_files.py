"""Tests that token files store the reference tokenizer's IDs in order at the minimum bit width."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyworks.llm import token_files
from tallyworks.llm.bit_packing import bits_needed, pack_bits, unpack_bits
from tallyworks.llm.piece_model import resolve_tokenizer_path
from tallyworks.llm.queries import packed_token_export
from tallyworks.llm.text_encoder import TextEncoder
from tallyworks.llm.token_blocks import Block, serialize_block
from tallyworks.llm.token_files import read_token_files, write_token_files

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　aé1!'",
    "  ",
    ".",
    "'s",
    "the",
    "à",
    "\U0001f600",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_ids(byte_pair_tokenizer):
    tokenizer = Tokenizer.from_file(str(byte_pair_tokenizer))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(byte_pair_tokenizer):
    return TextEncoder(byte_pair_tokenizer)


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert next(encoder.encode([pa.array(texts)])).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  Words\n", ""]
    expected = [
        Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert next(TextEncoder(path).encode([pa.array(texts)])).to_pylist() == expected


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_dense_and_supports_range_reads(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 26), 2**bits - 1
    )
    packed = pack_bits(values, bits)
    assert len(packed) == -(-27 * bits // 8)
    assert int.from_bytes(packed, "little") == sum(
        int(n) << bits * i for i, n in enumerate(values)
    )
    for start, stop in [(0, 27), (0, 0), (7, 9), (8, 16), (26, 27), (27, 27)]:
        assert (
            unpack_bits(np.frombuffer(packed, np.uint8), bits, start, stop)
            == values[start:stop]
        ).all()


def test_bit_widths_are_minimal_and_enforced():
    assert [bits_needed(size) for size in (1, 2, 32_000, 50_257, 65_536, 65_537)] == [
        1,
        1,
        15,
        16,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="fit"):
        pack_bits(np.array([8]), 3)


def test_detects_corrupt_block():
    content = bytearray(
        serialize_block(0, pa.array([5]), np.array([0, 3]), np.array([1, 2, 3]), 9)
    )
    # Flip a bit to simulate corruption.
    content[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Block(np.frombuffer(content, np.uint8), 0).verify()


def test_corrupt_truncated_or_missing_file_raises(
    spark, frame, byte_pair_tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCK_TEXT_BYTES", 1)
    write_token_files(
        frame("one text", "another"), str(tmp_path / "whole"), byte_pair_tokenizer, 2
    )
    (file,) = tmp_path.glob("whole/blocks/part*")
    content = file.read_bytes()
    # Flip a bit to simulate corruption.
    corrupted = content[:-3] + bytes([content[-3] ^ 1]) + content[-2:]
    cases = {
        "damaged": corrupted,
        "differs": content[: content.rindex(content[:8])],
        "missing": None,
    }
    for i, (expected_error, modified_content) in enumerate(cases.items()):
        case_dir = shutil.copytree(
            tmp_path / "whole/index", tmp_path / f"{i}/index"
        ).parent
        (case_dir / "blocks").mkdir()
        if modified_content:
            (case_dir / "blocks" / file.name).write_bytes(modified_content)
        with pytest.raises((PythonException, FileNotFoundError), match=expected_error):
            read_token_files(spark, str(case_dir)).collect()
