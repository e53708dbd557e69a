"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tallyworks.llm.batches import lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as one flat array of words; the words of text ``i`` are ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: pa.StringArray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Self:
        """Split texts on the ASCII ``separators``, dropping empty tokens."""
        data, offsets = utf8_bytes(texts)
        in_word = ~is_one_of(data, separators)
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        words_and_gaps = strings_from_offsets(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )
        return cls(
            words_and_gaps.take(np.arange(0, 2 * len(starts), 2)),
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, split_before: np.ndarray
    ) -> Self:
        """Split the output of `utf8_bytes` before each flagged byte, preserving all bytes."""
        is_boundary = np.append(split_before, True)
        is_boundary[offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        return cls(
            strings_from_offsets(data, token_offsets),
            np.searchsorted(token_offsets, offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.lengths - window_size + 1, 0)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        data, offsets = utf8_bytes(self.tokens)
        uint64_view = np.ndarray(
            len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        n_chunks = np.diff(offsets) // 8 + 1
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = np.repeat(offsets[:-1], n_chunks) + 8 * chunk_indices
        bytes_left = np.repeat(offsets[1:], n_chunks) - starts
        chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return np.add.reduceat(
            mix64(chunks + GOLDEN_RATIO * bytes_left.view(np.uint64)),
            lengths_to_offsets(n_chunks)[:-1],
        )


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` words starting at each word. Only hashes at `TokenizedTexts.window_starts` are valid."""
    hashes = word_hashes.copy()
    for shift in range(1, window_size):
        hashes *= GOLDEN_RATIO
        hashes[:-shift] += word_hashes[shift:]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null texts and their ``len(texts) + 1`` byte offsets."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an array of the strings ``data[offsets[i]:offsets[i + 1]]`` without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def is_one_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a Boolean mask of the bytes that are in ``byte_values``."""
    lookup = np.zeros(256, bool)
    lookup[list(byte_values)] = True
    return np.frombuffer(data.tobytes().translate(lookup.tobytes()), bool)
