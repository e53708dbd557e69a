"""Tests that vectorized word operations match plain Python string operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.batches import slice_by_bytes
from tallyworks.llm.words import TokenizedTexts, hash_windows

TEXTS = st.lists(st.text("ab\x00é\U0001f600 \n\t", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
def test_splits_words_on_whitespace(texts):
    words = TokenizedTexts.split(pa.array(["sliced off", *texts])[1:])
    actual = [
        words.tokens[start:stop].to_pylist()
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in texts]


@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, width):
    words = TokenizedTexts.split(pa.array(texts))
    tokens = words.tokens.to_pylist()
    starts = words.window_starts(width)
    windows = [tuple(tokens[start : start + width]) for start in starts]
    hashes = hash_windows(words.hashes(), width)[starts]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    texts = pa.array(["a", "b" * 5_000, "c", "d"])
    assert [
        np.arange(4)[row_slice].tolist() for row_slice in slice_by_bytes(texts, 1_000)
    ] == [[0], [1], [2, 3]]
