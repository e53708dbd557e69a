"""Tests that trie-based token counts match a reference unigram tokenizer."""

import re

import pytest
from hypothesis import given
from tokenizers.models import Unigram

from tallyworks.llm.queries import unigram_token_counts
from tallyworks.llm.token_counts import ScoredTrie, UnigramVocabulary


def build_reference_model(scores, byte_fallback):
    # Give special tokens the lowest score, or the library would match their literal names in the text.
    min_score = min(scores.values())
    special_tokens = ["﷐", *(f"<0x{byte:02X}>" for byte in range(256) if byte_fallback)]
    return Unigram(
        [*((piece, min_score) for piece in special_tokens), *scores.items()],
        0,
        byte_fallback,
    )


def test_shared_prefix_is_scored_once():
    trie = ScoredTrie(
        UnigramVocabulary.of({"token": -1.0, "s": -1.0, "ize": -1.0}, False)
    )
    assert [
        trie.insert(word) for word in ("tokens", "tokenize", "token", "tokens")
    ] == [2, 2, 1, 2]
    assert trie.n_prefixes == len("token" + "s" + "ize")
