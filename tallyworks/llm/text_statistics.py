"""Exact counts of words, symbols and repetition within each text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.batches import segment_sums
from tallyworks.llm.words import TokenizedTexts, is_one_of, utf8_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` of each text, given its tokenized words.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` the words inside five-word windows that occur more than once.
    """
    data, offsets = utf8_bytes(texts)
    return {
        "n_words": words.lengths,
        "word_chars": segment_sums(
            pc.utf8_length(words.tokens).to_numpy(), words.bounds
        ),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_one_of(data, SYMBOLS)), offsets)
        ),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        ),
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.bounds),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a boolean mask of the words covered by a window that repeats within the same text.

    To avoid hash collisions, each window key is a mixed-radix encoding of the text index and the word codes.
    """
    codes, n_codes = _factorize(words.tokens)
    starts = words.window_starts(REPEAT_WINDOW)
    window_keys = words.owners()[starts]
    n_keys = len(words.lengths)
    for offset in range(REPEAT_WINDOW):
        if n_keys * n_codes >= 2**63:
            window_keys, n_keys = _factorize(pa.array(window_keys))
        window_keys = window_keys * n_codes + codes[starts + offset]
        n_keys = n_keys * n_codes
    window_keys, _ = _factorize(pa.array(window_keys))
    repeated_starts = starts[np.bincount(window_keys)[window_keys] > 1]

    mask = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _factorize(values: pa.Array) -> tuple[np.ndarray, int]:
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
