"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tallyworks.llm.components import find_connected_components
from tallyworks.llm.probminhash import ExactSimilarity, Shingles
from tallyworks.llm.queries import duplicate_classes
from tests.support.compare import assert_same_rows


def count_shingles(text, width=5):
    words = text.lower().encode().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def probability_jaccard(x, y):
    shared = x.keys() & y.keys()
    weight_pairs = Counter((x[key], y[key]) for key in x | y) if shared else {}
    return sum(
        1 / sum(n * max(a / x[key], b / y[key]) for (a, b), n in weight_pairs.items())
        for key in shared
    )


def brute_force(texts):
    doc_shingles = [
        (doc_id, count_shingles(text)) for doc_id, text in texts if doc_id is not None
    ]
    labels = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (left_id, x), (right_id, y) in combinations(doc_shingles, 2):
        if (
            labels[left_id] != labels[right_id]
            and probability_jaccard(x, y) >= 0.8 - 1e-9
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, labels.get(doc_id)) for doc_id, _ in texts]


def test_signatures_approximate_exact_weighted_similarity():
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("abcdefgh", [rng.random() ** 3 for _ in range(8)], k=60))
        for _ in range(8)
    ]
    shingles = Shingles.of(pa.array(texts), 1)
    expected = [
        probability_jaccard(count_shingles(texts[0], 1), count_shingles(text, 1))
        for text in texts
    ]
    assert ExactSimilarity(shingles).between(0, np.arange(8)) == pytest.approx(expected)
    assert (
        ExactSimilarity(shingles).at_most(0, np.arange(8))
        >= np.subtract(expected, 1e-12)
    ).all()
    signatures = shingles.signatures(8_192)
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        expected, abs=0.025
    )


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (500, 100),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 200), 500]),
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a long, b long")),
        expected,
    )
