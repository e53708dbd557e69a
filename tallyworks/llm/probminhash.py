"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018), and Ertl, "ProbMinHash" (2020). With equal weights the similarity is the
ordinary Jaccard index.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.batches import lengths_to_offsets, concat_ranges, segment_sums
from tallyworks.llm.words import GOLDEN_RATIO, TokenizedTexts, mix64, hash_windows

# Shingles are identified by a 48-bit hash. During sorting, the high bits hold the text's index in the batch.
_HASH_BITS = 48
_MAX_ARRIVALS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Shingles:
    """Count-weighted shingle sets. Text ``i`` has the sorted, distinct ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Build lowercase shingles of ``shingle_size`` words. A shorter or empty text yields one shingle."""
        if len(texts) > 1 << (64 - _HASH_BITS):
            raise ValueError("too many texts for one slice")
        words = TokenizedTexts.split(pc.utf8_lower(texts))
        padded_bounds = lengths_to_offsets(np.maximum(words.lengths, shingle_size))
        padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
        padded_hashes[concat_ranges(padded_bounds[:-1], words.lengths)] = words.hashes()

        n_shingles = np.diff(padded_bounds) - shingle_size + 1
        hashes = hash_windows(padded_hashes, shingle_size)[
            concat_ranges(padded_bounds[:-1], n_shingles)
        ]
        prefixes = np.arange(len(texts), dtype=np.uint64) << _HASH_BITS
        keys, counts = np.unique(
            np.repeat(prefixes, n_shingles) | hashes >> (64 - _HASH_BITS),
            return_counts=True,
        )
        bounds = np.append(np.searchsorted(keys, prefixes), len(keys))
        return cls(keys & ((1 << _HASH_BITS) - 1), counts.astype(np.float64), bounds)

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute the ProbMinHash signatures, one row per text.

        Two signatures match in a register with probability equal to the texts' similarity.

        Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random
        register, which keeps the shingle with the earliest arrival. A shingle is pruned once its arrival time
        can no longer improve any register of its text, so n shingles cost about n + m ln m arrivals, not n * m.
        """
        n_texts = len(self.bounds) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        register_values = np.zeros(n_texts * n_registers, np.uint64)
        seeds, rates = mix64(self.hashes), self.weights
        text_ids = np.repeat(np.arange(n_texts), np.diff(self.bounds))
        elapsed = np.zeros(len(seeds))
        n_drawn = 0
        while len(seeds):
            n_steps = max(1, min(n_drawn // 2, _MAX_ARRIVALS_PER_BATCH // len(seeds)))
            draws = mix64(
                seeds
                + GOLDEN_RATIO
                * np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)[
                    :, None
                ]
            )
            wait_times = -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40)
            wait_times[0] += elapsed
            elapsed = np.cumsum(wait_times, axis=0, out=wait_times)[-1]
            arrival_times = (wait_times / rates).ravel()
            registers = (
                ((draws.view(np.int64) & 0xFFFFFF) * n_registers >> 24)
                + text_ids * n_registers
            ).ravel()

            np.minimum.at(min_times, registers, arrival_times)
            min_indices = np.flatnonzero(arrival_times == min_times[registers])
            register_values[registers[min_indices]] = seeds[min_indices % len(seeds)]

            active = np.flatnonzero(
                elapsed / rates < min_times.reshape(n_texts, -1).max(axis=1)[text_ids]
            )
            seeds = seeds[active]
            rates = rates[active]
            text_ids = text_ids[active]
            elapsed = elapsed[active]
            n_drawn += n_steps
        return register_values.reshape(n_texts, n_registers)


class ExactSimilarity:
    """Computes the exact probability Jaccard similarity between texts in one `Shingles` batch."""

    def __init__(self, shingles: Shingles):
        distinct_hashes, self._codes = np.unique(shingles.hashes, return_inverse=True)
        self._weights = shingles.weights
        self._bounds = shingles.bounds
        self._totals = segment_sums(shingles.weights, shingles.bounds)
        self._scratch = np.zeros(len(distinct_hashes))

    def between(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the similarity between the text at index ``query`` and each of the ``candidates``.

        The similarity is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i).
        With the shared shingles sorted by x / y, the maximum is the y term up to i and the x term
        after it, so prefix sums give all denominators.
        """
        query_entries = slice(self._bounds[query], self._bounds[query + 1])
        sizes = self._bounds[candidates + 1] - self._bounds[candidates]
        candidate_entries = concat_ranges(self._bounds[candidates], sizes)
        self._scratch[self._codes[query_entries]] = self._weights[query_entries]
        x = self._scratch[self._codes[candidate_entries]]
        self._scratch[self._codes[query_entries]] = 0

        shared = np.flatnonzero(x)
        x = x[shared]
        y = self._weights[candidate_entries[shared]]
        bounds = np.searchsorted(shared, lengths_to_offsets(sizes))
        pair_ids = np.repeat(np.arange(len(candidates)), np.diff(bounds))
        order = np.lexsort((x / y, pair_ids))
        x, y = x[order], y[order]
        x_cumsum = np.append(0, np.cumsum(x))
        y_cumsum = np.append(0, np.cumsum(y))
        x_suffix_sums = (
            self._totals[query] + x_cumsum[bounds[:-1]][pair_ids] - x_cumsum[1:]
        )
        y_prefix_sums = (self._totals[candidates] - y_cumsum[bounds[1:]])[
            pair_ids
        ] + y_cumsum[1:]
        return segment_sums(1 / (x_suffix_sums / x + y_prefix_sums / y), bounds)

    def at_most(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on `between` without scanning the postings of common shingles.

        Merging all shared shingles into one can only raise the similarity, to 1 / (1 / a + 1 / b - 1), where
        a and b are the shared fractions of each text's weight. Common shingles, which occur in more than
        half of the texts, are assumed to be shared.
        """
        is_common, common_weights, text_ids, weights, posting_bounds = (
            self._rare_postings
        )
        entries = np.arange(self._bounds[query], self._bounds[query + 1])
        entries = entries[~is_common[entries]]
        starts = posting_bounds[self._codes[entries]]
        sizes = posting_bounds[self._codes[entries] + 1] - starts
        hits = concat_ranges(starts, sizes)
        n_texts = len(self._totals)
        x_shared = (
            np.bincount(
                text_ids[hits], np.repeat(self._weights[entries], sizes), n_texts
            )[candidates]
            + common_weights[query]
        )
        y_shared = (
            np.bincount(text_ids[hits], weights[hits], n_texts) + common_weights
        )[candidates]
        with np.errstate(divide="ignore"):
            return 1 / (
                self._totals[query] / x_shared + self._totals[candidates] / y_shared - 1
            )

    @cached_property
    def _rare_postings(self) -> tuple[np.ndarray, ...]:
        """An inverted index of the shingles that occur in at most half of the texts.

        The tuple holds the mask of common entries, their total weight per text, the text index and
        weight of each rare posting, and the bounds of each shingle's posting list.
        """
        is_common = 2 * np.bincount(self._codes)[self._codes] > len(self._totals)
        rare = np.flatnonzero(~is_common)
        rare = rare[np.argsort(self._codes[rare])]
        posting_bounds = lengths_to_offsets(
            np.bincount(self._codes[rare], minlength=len(self._scratch))
        )
        text_ids = np.searchsorted(self._bounds, rare, "right") - 1
        return (
            is_common,
            segment_sums(self._weights * is_common, self._bounds),
            text_ids,
            self._weights[rare],
            posting_bounds,
        )


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per text and band. Each band is hashed with a different seed."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
