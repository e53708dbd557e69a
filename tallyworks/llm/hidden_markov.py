"""Scaled forward-backward algorithm for hidden Markov models (Rabiner 1989), vectorized across sequences.

Sequences are slices of one flat symbol array. They are sorted longest first and processed in lockstep, so each
time step is one matrix product over the active sequences. Unusually long sequences are split into blocks.
Splitting is exact: each block's transfer matrix propagates the forward and backward probabilities across it.
Transfer matrices cost several times as much as the recursions, so it is best to batch sequences of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Start with a high self-transition probability so that states can learn passage-level features, such as language.
_INITIAL_PERSISTENCE = 0.8
# Pseudocount that smooths each state's emissions towards the global symbol frequencies.
_PRIOR_COUNT = 50.0

_BLOCK = 128
# Fixed overhead per time step, expressed as the number of symbols whose transfer matrices take as long to compute.
_TRAINING_STEP_COST = 48
_SCORING_STEP_COST = 16
# Rescale transfer matrices after this many symbols, well before they could underflow.
_RESCALE_INTERVAL = 8


class _Blocks(NamedTuple):
    """Sequence blocks, longest first. ``owners`` is the sequence index and ``numbers`` the block index within it.

    ``entering`` is the distribution of a block's first state given all preceding symbols. ``ahead`` is
    proportional to the probability of all subsequent symbols, given the first state after the block.
    """

    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray
    goes_on: np.ndarray
    entering: np.ndarray
    ahead: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities, indexed as ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialize a model whose emissions are random perturbations of the symbol ``frequencies``."""
        emission = frequencies[:, None] * np.random.default_rng(seed).gamma(
            2.0, size=(len(frequencies), n_states)
        )
        transition = (
            _INITIAL_PERSISTENCE * np.eye(n_states)
            + (1 - _INITIAL_PERSISTENCE) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, frequencies: np.ndarray) -> Self:
        """Run the M-step on the summed `expected_counts`. Smoothing keeps every probability positive."""
        n_states = counts.shape[1]
        transitions = counts[: n_states + 1] + 1 / n_states
        transitions /= transitions.sum(axis=1, keepdims=True)
        emission = counts[n_states + 1 :] + _PRIOR_COUNT * frequencies[:, None]
        return cls(transitions[0], transitions[1:], emission / emission.sum(axis=0))

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the count matrix: one start row, one transition row per state and one emission row per symbol."""
        return 1 + len(self.start) + len(self.emission), len(self.start)

    def log10_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        blocks = self._blocks(symbols, starts, lengths, _SCORING_STEP_COST)
        totals = np.zeros(len(blocks.starts))
        for _, _, _, scale in self._forward(symbols, blocks):
            totals[: len(scale)] += np.log10(scale[:, 0])
        return np.bincount(blocks.owners, totals, len(lengths))

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the E-step on complete, non-empty sequences and return counts in the `counts_shape` layout."""
        blocks = self._blocks(symbols, starts, lengths, _TRAINING_STEP_COST)
        steps = list(self._forward(symbols, blocks))
        n_states = len(self.start)
        transition_t = self.transition.T.copy()
        pair_weights = np.zeros((n_states, n_states))
        next_beta = np.zeros((0, n_states))
        for _, emission_probs, alpha, scale in reversed(steps):
            pair_weights += alpha[: len(next_beta)].T @ next_beta
            if len(next_beta) < len(alpha):
                ending_blocks = slice(len(next_beta), len(alpha))
                last_alpha = alpha[ending_blocks]
                exit_beta = blocks.ahead[ending_blocks]
                scaled_exit_beta = exit_beta / (
                    last_alpha @ self.transition * exit_beta
                ).sum(axis=1, keepdims=True)
                pair_weights += (
                    last_alpha.T * blocks.goes_on[ending_blocks]
                ) @ scaled_exit_beta
                next_beta = np.concatenate([next_beta, scaled_exit_beta])
            beta = next_beta @ transition_t
            alpha *= beta
            emission_probs *= beta
            next_beta = np.divide(emission_probs, scale, out=emission_probs)

        observed = np.concatenate([step[0] for step in steps], dtype=np.intp)
        posteriors = np.concatenate(
            [step[2].T for step in steps],
            axis=1,
            out=np.empty((n_states, len(observed))),
        )
        emission_counts = [
            np.bincount(observed, weights, len(self.emission)) for weights in posteriors
        ]
        start_counts = steps[0][2][blocks.numbers == 0].sum(axis=0)
        return np.vstack(
            [
                start_counts,
                pair_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _blocks(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        step_cost: int,
    ) -> _Blocks:
        split_threshold = _choose_split_threshold(lengths, step_cost)
        block_sizes = np.where(lengths > split_threshold, _BLOCK, split_threshold)
        n_blocks = -(-lengths // block_sizes)
        seq_ids = np.repeat(np.arange(len(lengths)), n_blocks)
        positions = np.arange(len(seq_ids)) - (np.cumsum(n_blocks) - n_blocks)[seq_ids]
        offsets = block_sizes[seq_ids] * positions
        starts, lengths = starts[seq_ids] + offsets, np.minimum(
            lengths[seq_ids] - offsets, block_sizes[seq_ids]
        )
        order = np.argsort(-lengths, kind="stable")
        has_next = positions + 1 < n_blocks[seq_ids]

        split_blocks = order[n_blocks[seq_ids[order]] > 1]
        transfers = np.empty((len(seq_ids), *self.transition.shape))
        transfers[split_blocks] = self._transfers(
            symbols, starts[split_blocks], lengths[split_blocks]
        )
        priors = np.tile(self.start, (len(seq_ids), 1))
        exit_beta = np.ones((len(seq_ids), len(self.start)))
        fwd = np.flatnonzero(has_next & (positions == 0))
        bwd = np.flatnonzero(~has_next & (positions > 0))
        while len(fwd):
            priors[fwd + 1] = _normalize_rows(
                np.einsum("bi,bij->bj", priors[fwd], transfers[fwd])
            )
            exit_beta[bwd - 1] = _normalize_rows(
                np.einsum("bij,bj->bi", transfers[bwd], exit_beta[bwd])
            )
            fwd = fwd[has_next[fwd + 1]] + 1
            bwd = bwd[positions[bwd] > 1] - 1
        return _Blocks(
            *(
                column[order]
                for column in (
                    starts,
                    lengths,
                    seq_ids,
                    positions,
                    has_next,
                    priors,
                    exit_beta,
                )
            )
        )

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each block's transfer matrix, proportional to P(symbols, state after the block | first state)."""
        n_states = len(self.start)
        # Keep blocks on the last axis, where NumPy's loops are fastest.
        active = np.repeat(np.eye(n_states)[:, :, None], len(starts), axis=2)
        finished = []
        for step, observed in enumerate(_iter_time_steps(symbols, starts, lengths), 1):
            finished.append(active[:, :, len(observed) :].copy())
            active = self.transition.T @ (
                active[:, :, : len(observed)]
                * self.emission.take(observed, axis=0).T.copy()
            )
            if step % _RESCALE_INTERVAL == 0:
                active /= active.sum(axis=(0, 1))
        return np.concatenate([active, *reversed(finished)], axis=2).transpose(2, 0, 1)

    def _forward(self, symbols: np.ndarray, blocks: _Blocks) -> Iterator[tuple]:
        """Yield each time step's symbols, emission rows, normalized forward probabilities and scaling factors."""
        predicted = blocks.entering
        ones = np.ones((len(self.start), 1))
        for observed in _iter_time_steps(symbols, blocks.starts, blocks.lengths):
            emission_probs = self.emission.take(observed, axis=0)
            alpha = predicted[: len(observed)] * emission_probs
            scale = alpha @ ones
            alpha /= scale
            predicted = alpha @ self.transition
            yield observed, emission_probs, alpha, scale


def _choose_split_threshold(lengths: np.ndarray, step_cost: int) -> int:
    """Return the length that minimizes time step overhead plus the transfer matrix cost of all longer sequences."""
    sorted_lengths = -np.sort(-lengths[lengths > _BLOCK].astype(np.int64))
    n_steps = np.append(sorted_lengths, _BLOCK)
    n_split_symbols = np.append(0, np.cumsum(sorted_lengths))
    return int(n_steps[np.argmin(step_cost * n_steps + n_split_symbols)])


def _iter_time_steps(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each time step, the symbol of every block that is still active."""
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return (
        symbols[step:].take(starts[:n_active])
        for step, n_active in enumerate(active_counts.tolist())
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
