"""An inverted index of byte trigrams, and translation of regular expressions into Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries
are ASCII-lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.words import utf8_bytes

# Stop enumerating a subpattern's exact matches when there are more than this many.
_MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR of terms, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


FULL_SCAN = Query(True, frozenset())


class TrigramIndex:
    """An inverted index from each of ``trigrams`` to a sorted posting list of text indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._n_texts = len(texts)
        data, offsets = utf8_bytes(pc.ascii_lower(texts))
        codes = (
            np.ndarray(
                len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
            )
            & 0xFFFFFF
        )
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[_encode_trigram(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        entries = codes[positions].astype(np.int64) * self._n_texts + text_indices
        self._entries = np.unique(entries[positions + 3 <= offsets[text_indices + 1]])

    def search(self, term: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that match a query or contain a single trigram."""
        if isinstance(term, bytes):
            base_key = _encode_trigram(term) * self._n_texts
            start, stop = np.searchsorted(
                self._entries, [base_key, base_key + self._n_texts]
            )
            return self._entries[start:stop] - base_key
        if term == FULL_SCAN:
            return np.arange(self._n_texts)
        postings = sorted(map(self.search, term.terms), key=len)
        if term.needs_all:
            return reduce(
                lambda acc, indices: np.intersect1d(acc, indices, assume_unique=True),
                postings,
            )
        return np.unique(np.concatenate(postings))


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern``, or `FULL_SCAN` if no trigram is required.

    The pattern is parsed by `re` with the ``ASCII`` flag.
    """
    return _to_query(_analyze_sequence(regex_syntax.parse(pattern, re.ASCII)))


def _analyze_sequence(items: Iterable) -> set[bytes] | Query:
    """Return the exact match set of the concatenated items if it is small, otherwise a query every match satisfies."""
    required, exact_strings = [], {b""}
    for operator, argument in items:
        item = _analyze_item(operator.name, argument)
        if isinstance(item, Query):
            required += [_to_query(exact_strings), item]
            exact_strings = {b""}
        elif len(exact_strings) * len(item) > _MAX_EXACT_STRINGS:
            required.append(_to_query(exact_strings))
            exact_strings = item
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in item
            }
    return _all_of([*required, _to_query(exact_strings)]) if required else exact_strings


def _analyze_item(operator: str, argument) -> set[bytes] | Query:
    match operator, argument:
        case "LITERAL", code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < 8:
            return _analyze_alternation(
                [
                    _analyze_item("LITERAL", code_point)
                    for code_point in range(low, high + 1)
                ]
            )
        case "IN", members:
            return _analyze_alternation(
                [_analyze_item(opcode.name, value) for opcode, value in members]
            )
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case ("SUBPATTERN", (*_, body)) | ("ATOMIC_GROUP", body):
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            body,
        ):
            if min_repeats == 0:
                return (
                    _analyze_alternation([{b""}, _analyze_sequence(body)])
                    if max_repeats == 1
                    else FULL_SCAN
                )
            first_repeats = _analyze_sequence(list(body) * min(min_repeats, 3))
            return (
                first_repeats
                if min_repeats == max_repeats <= 3
                else _to_query(first_repeats)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return FULL_SCAN


def _analyze_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_to_query, branches))


def _to_query(part: set[bytes] | Query) -> Query:
    if isinstance(part, Query):
        return part
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2)) for literal in part
    )


def _all_of(terms: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(terms) - {FULL_SCAN})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return FULL_SCAN if FULL_SCAN in terms else Query(False, terms)


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "little")
