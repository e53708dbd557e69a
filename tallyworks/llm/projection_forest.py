"""Random-projection spill trees that assign nearby unit vectors to the same leaf with high probability.

A tree recursively partitions its vectors along random directions, one per level. A vector within the
margin of a split goes to both children, so close pairs are rarely separated (Liu, Moore, Gray and Yang,
"An Investigation of Practical Approximate Nearest Neighbor Algorithms", 2004). Split thresholds are
fitted on a sample, after which any task can route any vector to all of its leaves.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

# Margin on each side of a split, as a fraction of the maximum distance of a close pair.
SPILL = 0.3
# Extra margin for a ball, in radii, so its members are split from their neighbours no more often than single points.
BALL_SPILL = 1.5
MAX_DEPTH = 48

_LEAF = -1
# With fewer samples than this per side, both children of a split share one subtree.
_MIN_SAMPLED = 128
# Maximum fraction of a node's pairs that may remain after a split. Splitting a dense cluster would only duplicate it.
_MAX_PAIR_SHARE = 0.8
_N_PROBES = 2_000


@dataclass(frozen=True)
class Tree:
    """A spill tree stored as arrays, with the root as the last node.

    Node ``i`` splits along its level's direction at threshold ``cuts[i]`` into the nodes ``children[i]``.
    """

    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    margin: float

    def route(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each ball to all of its leaves and return parallel arrays of row indices and leaf ids.

        A leaf id is the root-to-leaf path in binary, prefixed with a 1 bit.
        """
        projections = centres @ self.directions
        margins = self.margin + BALL_SPILL * radii
        rows = np.arange(len(centres))
        paths = np.ones(len(centres), np.int64)
        nodes = np.full(len(centres), len(self.cuts) - 1)
        assignments = []
        for level in count():
            is_internal = nodes != _LEAF
            assignments.append((rows[~is_internal], paths[~is_internal]))
            if not is_internal.any():
                return tuple(map(np.concatenate, zip(*assignments)))
            rows = rows[is_internal]
            paths = paths[is_internal]
            nodes = nodes[is_internal]
            deltas = projections[rows, level] - self.cuts[nodes]
            sides, indices = np.nonzero(
                [deltas <= margins[rows], deltas >= -margins[rows]]
            )
            rows = rows[indices]
            paths = 2 * paths[indices] + sides
            nodes = self.children[nodes[indices], sides]


@dataclass(frozen=True)
class Forest:
    """Spill trees for vectors of the same dimension. An empty forest assigns all vectors to one leaf."""

    trees: tuple[Tree, ...] = ()

    def route(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply `Tree.route` for every tree, making leaf ids unique across trees.

        Centres quantized to a few bits are projected without rounding error, so routing is identical in all tasks.
        """
        if not self.trees:
            return np.arange(len(centres)), np.ones(len(centres), np.int64)
        rows, paths = zip(*(tree.route(centres, radii) for tree in self.trees))
        leaf_ids = [
            path | tree_id << (MAX_DEPTH + 1) for tree_id, path in enumerate(paths)
        ]
        return np.concatenate(rows), np.concatenate(leaf_ids)


def fit_forest(
    sample: np.ndarray,
    n_vectors: float,
    distance: float,
    leaf_size: int,
    recall: float,
    seed: int,
) -> Forest:
    """Fit trees until at least a fraction ``recall`` of the pairs exactly ``distance`` apart share a leaf.

    ``sample`` represents a dataset of ``n_vectors`` vectors. Recall is estimated on held-out sample
    vectors, each paired with a synthetic neighbour in a random direction. Closer pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    probes = rng.choice(sample[::8], _N_PROBES)
    offsets = rng.normal(size=probes.shape)
    neighbours = probes + distance * offsets / np.linalg.norm(
        offsets, axis=1, keepdims=True
    )

    trees, matched_probes = [], set()
    while len(matched_probes) < recall * _N_PROBES:
        trees.append(
            _fit_tree(
                np.delete(sample, np.s_[::8], axis=0),
                n_vectors,
                SPILL * distance,
                leaf_size,
                rng,
            )
        )
        probe_leaves, neighbour_leaves = (
            set(zip(*trees[-1].route(vectors, np.zeros(_N_PROBES))))
            for vectors in (probes, neighbours)
        )
        matched_probes.update(probe for probe, _ in probe_leaves & neighbour_leaves)
    return Forest(tuple(trees))


def _fit_tree(
    sample: np.ndarray,
    n_vectors: float,
    margin: float,
    leaf_size: int,
    rng: np.random.Generator,
) -> Tree:
    directions = np.round(256 * rng.normal(size=(sample.shape[1], MAX_DEPTH))) / 256
    thresholds, children = [], []

    def build_subtree(projections: np.ndarray, size: float, level: int) -> int:
        if size <= leaf_size or level == MAX_DEPTH or not len(projections):
            return _LEAF
        values = np.sort(projections[:, level])
        left_fraction = np.searchsorted(values, values + margin, "right") / len(values)
        right_fraction = 1 - np.searchsorted(values, values - margin) / len(values)
        best = np.argmin(left_fraction**2 + right_fraction**2)
        if left_fraction[best] ** 2 + right_fraction[best] ** 2 > _MAX_PAIR_SHARE:
            return _LEAF
        if len(values) < 2 * _MIN_SAMPLED:
            left = right = build_subtree(
                projections,
                size * max(left_fraction[best], right_fraction[best]),
                level + 1,
            )
        else:
            deltas = projections[:, level] - values[best]
            left = build_subtree(
                projections[deltas <= margin], size * left_fraction[best], level + 1
            )
            right = build_subtree(
                projections[deltas >= -margin], size * right_fraction[best], level + 1
            )
        thresholds.append(values[best])
        children.append((left, right))
        return len(thresholds) - 1

    build_subtree(sample @ directions, n_vectors, 0)
    return Tree(directions, np.array(thresholds), np.array(children), margin)
