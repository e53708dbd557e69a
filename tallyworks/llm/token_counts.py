"""Count the tokens in unigram segmentations without materializing the segmentations.

The best score of a prefix does not depend on what follows it. Distinct pre-tokens are therefore
inserted into a trie that caches these Viterbi scores, so a shared prefix is scored only once.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm.batches import to_list_array, segment_sums, slice_by_bytes
from tallyworks.llm.distinct_words import map_distinct_words
from tallyworks.llm.piece_model import MARKER, PieceModel

# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# Longer prefixes are still scored, but not cached. This is SentencePiece's maximum piece length.
MAX_TRIE_DEPTH = 512


@dataclass(frozen=True)
class UnigramVocabulary:
    """Unigram scores: ``endings`` maps each piece to its score and any other suffix of a piece to None."""

    endings: dict[str, float | None]
    unknown_score: float
    byte_fallback: bool

    @classmethod
    def of(
        cls, scores: Mapping[str, float], byte_fallback: bool
    ) -> "UnigramVocabulary":
        """Build a vocabulary from piece scores.

        Unknown characters count as one token per byte with ``byte_fallback``, otherwise one per consecutive run.
        """
        suffix_scores = {
            piece[start:]: None for piece in scores for start in range(1, len(piece))
        } | dict(scores)
        return cls(suffix_scores, min(scores.values()) - UNKNOWN_PENALTY, byte_fallback)


class _TrieNode(NamedTuple):
    score: float
    n_tokens: int
    ends_unknown: bool
    children: dict


class ScoredTrie:
    """A trie that caches the score and token count of each prefix's best segmentation."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._root = _TrieNode(0.0, 0, False, {})
        self.n_prefixes = 0

    def insert(self, word: str) -> int:
        """Insert a word and return its token count, scoring only uncached prefixes."""
        path = [self._root]
        for character in word[:MAX_TRIE_DEPTH]:
            children = path[-1].children
            if character not in children:
                children[character] = self._extended(path, word)
            path.append(children[character])
        for end in range(MAX_TRIE_DEPTH + 1, len(word) + 1):
            path = [*path[1:], self._extended(path, word[end - len(path) : end])]
        return path[-1].n_tokens

    def _extended(self, path: list[_TrieNode], word: str) -> _TrieNode:
        """Return the node that extends ``path`` by one character. Ties prefer the longer final piece."""
        vocabulary, end = self._vocabulary, len(path)
        best_score = -math.inf
        n_tokens = 0
        is_unknown = False
        if vocabulary.endings.get(word[end - 1]) is None:
            n_added = (
                len(word[end - 1].encode())
                if vocabulary.byte_fallback
                else not path[-1].ends_unknown
            )
            best_score = path[-1].score + vocabulary.unknown_score
            n_tokens = path[-1].n_tokens + n_added
            is_unknown = True
        for start in range(end - 1, -1, -1):
            score = vocabulary.endings.get(word[start:end], False)
            if score is False:
                break
            if score is not None and path[start].score + score >= best_score:
                best_score = path[start].score + score
                n_tokens = path[start].n_tokens + 1
                is_unknown = False
        self.n_prefixes += 1
        return _TrieNode(best_score, n_tokens, is_unknown, {})


def compute_zipf_scores(model_path: str | Path) -> dict[str, float]:
    """Estimate piece log probabilities with Zipf's law for a BPE model, whose file stores only ranks."""
    pieces = PieceModel(model_path).scores()
    harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(pieces, 1)
    }


def count_tokens(
    docs: DataFrame,
    model_path: str | Path,
    scores: Mapping[str, float] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_pretokens`` and ``n_tokens`` for the most likely segmentation of its text.

    The SentencePiece model provides the normalization and the pieces. ``scores`` holds the piece log
    probabilities and defaults to the model file's scores, which suits a unigram model. Null or empty texts
    have a count of 0, and long texts are never truncated. Null and duplicate document ids pass through
    unchanged, and other columns are ignored.
    """
    model = PieceModel(model_path)
    piece_scores = {
        piece.replace(MARKER, " "): score
        for piece, score in (scores or model.scores()).items()
    }
    byte_fallback = model.processor.is_byte(model.processor.piece_to_id("<0x00>"))
    sc = docs.sparkSession.sparkContext
    model_bc = sc.broadcast(model)
    vocabulary_bc = sc.broadcast(UnigramVocabulary.of(piece_scores, byte_fallback))

    def count_word_tokens(words: pa.StringArray) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        counts = np.zeros(len(words), np.int32)
        # Sorting makes shared prefixes adjacent, so using one trie per slice repeats very little work.
        for chunk in slice_by_bytes(sorted_words):
            counts[order[chunk]] = list(
                map(
                    ScoredTrie(vocabulary_bc.value).insert,
                    sorted_words[chunk].to_pylist(),
                )
            )
        return to_list_array(counts, np.arange(len(words) + 1))

    def aggregate_counts(counts: pa.ListArray) -> dict[str, np.ndarray]:
        offsets = counts.offsets.to_numpy().astype(np.int64)
        return {
            "n_pretokens": np.diff(offsets),
            "n_tokens": segment_sums(counts.values.to_numpy(), offsets),
        }

    return map_distinct_words(
        docs,
        lambda texts: model_bc.value.marked_words(texts),
        count_word_tokens,
        finish=aggregate_counts,
        columns="n_pretokens long, n_tokens long",
        bucket_key=_prefix_partition_keys,
        id_col=id_col,
        text_col=text_col,
    )


def _prefix_partition_keys(words: pa.StringArray) -> pa.StringArray:
    """Return partition keys that route words with a common prefix to the same trie.

    Long words, such as URLs from one site, use a longer prefix to avoid skew.
    """
    is_short = pc.less_equal(pc.utf8_length(words), 14)
    return pc.if_else(
        is_short,
        pc.utf8_slice_codeunits(words, 0, 7),
        pc.utf8_slice_codeunits(words, 0, -4),
    )
