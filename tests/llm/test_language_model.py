"""Tests for the language model: exact counts, forward-backward correctness and held-out likelihood."""

import math
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.hidden_markov import HiddenMarkovModel
from tallyworks.llm.language_model import END_TOKEN, score_texts, train_language_model
from tallyworks.llm.queries import language_model_scores


def tokens(text):
    return [word.decode() for word in text.encode().lower().split()] + [END_TOKEN]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def unigram_scores(text, counts):
    doc_tokens = tokens(text)
    denominator = counts.total() + len(counts) + 1
    score = math.fsum(
        math.log10((counts[token] + 1) / denominator) for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), score


def test_multi_state_model_outperforms_single_state_on_held_out_text(
    spark, sample_tables
):
    docs = spark.read.parquet(f"{sample_tables.path}/documents.parquet")

    def held_out_score(**options):
        model = train_language_model(docs.filter("doc_id % 5 > 0"), **options)
        scores = score_texts(docs.filter("doc_id % 5 = 0"), model)
        return scores.selectExpr("sum(score) / sum(n_tokens)").first()[0]

    assert held_out_score() > held_out_score(n_states=1, n_iterations=1) + 0.1


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2, 0], [1, 3, 3, 0, 2], [3], [0, 1, 1]]
    likelihoods = []
    counts = np.zeros(model.counts_shape)
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        weights = model.start[paths[:, 0]] * model.transition[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        weights *= model.emission[symbols, paths].prod(axis=1)
        likelihoods.append(math.log10(weights.sum()))
        for path, weight in zip(paths, weights / weights.sum()):
            np.add.at(
                counts,
                ([0, *(1 + path[:-1]), *(4 + np.array(symbols))], [*path, *path]),
                weight,
            )

    args = np.concatenate(sequences), np.array([0, 2, 7, 8]), np.array([2, 5, 1, 3])
    assert model.log10_likelihoods(*args) == pytest.approx(likelihoods)
    assert model.expected_counts(*args) == pytest.approx(counts)


@pytest.mark.parametrize("like_lengths", [(), range(280, 340)])
def test_long_sequences_match_reference_forward_backward(like_lengths):
    rng = np.random.default_rng(1)
    # High self-transition probabilities and similar emissions make each block depend on distant blocks.
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), 0.997 * np.eye(3) + 0.001, rng.dirichlet([300] * 4, 3).T
    )
    sequences = [
        rng.integers(4, size=length)
        for length in (129, 1, 5_000, 128, 256, 700, *like_lengths)
    ]
    likelihoods = []
    counts = np.zeros(model.counts_shape)
    for symbols in sequences:
        forward, scales, backward = [], [], np.ones(3)
        for symbol in symbols:
            joint = (
                forward[-1] @ model.transition if forward else model.start
            ) * model.emission[symbol]
            forward.append(joint / joint.sum())
            scales.append(joint.sum())
        for t in reversed(range(len(symbols))):
            counts[4 + symbols[t]] += forward[t] * backward
            weighted_backward = model.emission[symbols[t]] * backward / scales[t]
            if t:
                counts[1:4] += (
                    np.outer(forward[t - 1], weighted_backward) * model.transition
                )
                backward = model.transition @ weighted_backward
        counts[0] += forward[0] * backward
        likelihoods.append(np.log10(scales).sum())

    lengths = np.array(list(map(len, sequences)))
    args = np.concatenate(sequences), np.cumsum(lengths) - lengths, lengths
    assert model.log10_likelihoods(*args) == pytest.approx(likelihoods, rel=1e-11)
    assert model.expected_counts(*args) == pytest.approx(counts, rel=1e-9)


def test_only_length_outliers_use_transfer_matrices(monkeypatch):
    symbols_per_call = []
    original_transfers = HiddenMarkovModel._transfers

    def spy_transfers(model, symbols, starts, lengths):
        symbols_per_call.append(lengths.sum())
        return original_transfers(model, symbols, starts, lengths)

    monkeypatch.setattr(HiddenMarkovModel, "_transfers", spy_transfers)
    model = HiddenMarkovModel.initial(np.full(4, 0.25), 3, 0)
    lengths = np.array([*[500] * 200, 20_000])
    model.expected_counts(
        np.zeros(lengths.sum(), int), np.cumsum(lengths) - lengths, lengths
    )
    assert symbols_per_call == [20_000]
