"""Text encoding with Hugging Face tokenizers, accelerated by a word cache where the tokenizer allows it."""

import json
import os
import re
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyworks.llm.batches import lengths_to_offsets, to_list_array
from tallyworks.llm.distinct_words import WordCache, per_text
from tallyworks.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    is_one_of,
    strings_from_offsets,
    utf8_bytes,
)

# The tokenizers library is fastest on strings of about this many words.
_WORDS_PER_CALL = 200
_CACHE_BYTES = 16 << 20

_PUNCTUATION = ".,;:!?#$%&*)"
_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
] + ["\u180e".encode()]
_SINGLE_BYTE_SPACES = b"".join(space for space in _SPACES if len(space) == 1)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1
]


class TextEncoder:
    """A tokenizer held in memory, so executors do not need access to the tokenizer file.

    A plain byte-level BPE tokenizer never merges whitespace into the preceding word, or punctuation into a
    preceding letter. For such tokenizers, texts are split at those boundaries and each worker caches the
    encoded words. Other tokenizers encode whole texts. In both cases the ids match
    ``encode(text, add_special_tokens=False)``, with no truncation or padding.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _preserves_word_boundaries(json.loads(self._definition))
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in ("_definition", "_by_word", "vocabulary_size")
        }

    def encode(self, batches: list[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode each batch of texts into an array with one list of token ids per text."""
        if not self._by_word:
            return (
                pa.array(list(self._ids(texts)), pa.list_(pa.int32()))
                for texts in batches
            )
        words = [
            TokenizedTexts.cut(data, offsets, _word_start_mask(data))
            for data, offsets in map(utf8_bytes, batches)
        ]
        encoded_words = self._table.look_up([batch.tokens for batch in words])
        return map(per_text, encoded_words, [batch.bounds for batch in words])

    def _ids(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in texts.to_pylist():
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Concatenate words where safe, encode the chunks, and split the ids by word using token byte lengths."""
        data, offsets = utf8_bytes(words)
        split_mask = np.append(~_word_start_mask(data)[offsets[:-1]], True)
        split_mask[::_WORDS_PER_CALL] = True
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(strings_from_offsets(data, offsets[split_mask]))
            ),
            np.int32,
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _table(self) -> WordCache:
        return WordCache(self._encode_words, _CACHE_BYTES)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        lengths = np.zeros(self.vocabulary_size, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            lengths[token_id] = (
                len(token.encode()) if token_id in added_tokens else len(token)
            )
        return lengths


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a new word.

    A word starts at ASCII whitespace not preceded by any Unicode whitespace, or at punctuation after an ASCII letter.
    """
    mask = is_one_of(data, WHITESPACE).copy()
    mask[1:] &= ~is_one_of(data[:-1], _SINGLE_BYTE_SPACES)
    suffix_pos = np.flatnonzero(mask[2:] & (data[1:-1] >= 0x80))
    mask[suffix_pos + 2] = ~np.isin(
        data[suffix_pos].astype(np.int64) << 8 | data[suffix_pos + 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    mask[1:] |= is_one_of(data[1:], _PUNCTUATION.encode()) & is_one_of(
        data[:-1], string.ascii_letters.encode()
    )
    return mask
