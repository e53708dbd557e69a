"""Partition vectors into nested Voronoi cells so that nearby vectors are shuffled to the same task."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_BRANCHES = 256
_PIVOT_ITERATIONS = 5
_BATCH_POINTS = 10_000


@dataclass(frozen=True)
class Cell:
    """A leaf cell and the sample points assigned to it."""

    number: int
    members: np.ndarray


@dataclass(frozen=True)
class Region:
    """An internal node, where ``parts[i]`` holds the points nearest to ``pivots[i]``."""

    pivots: np.ndarray
    parts: list[SpaceTree]


SpaceTree = Region | Cell
# Each cell paired with the indices of the points assigned to it.
CellAssignments = list[tuple[Cell, np.ndarray]]


def squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise squared distances with one matrix product, plus a rounding error bound per point."""
    points = points - targets[0]
    targets = targets - targets[0]
    sq_norms = np.einsum("ij,ij->i", points, points)
    target_sq_norms = np.einsum("ij,ij->i", targets, targets)
    sq_dists = points @ (-2 * targets.T)
    sq_dists += target_sq_norms
    sq_dists += sq_norms[:, None]
    return sq_dists, (points.shape[1] + 8) * np.finfo(points.dtype).eps * (
        sq_norms + target_sq_norms.max()
    )


def partition_space(sample: np.ndarray, n_cells: int) -> SpaceTree:
    """Build a tree of about ``n_cells`` roughly balanced cells. The sample must be in random order."""
    cell_ids = itertools.count()

    def build_tree(points: np.ndarray, n_leaves: int) -> SpaceTree:
        pivots, groups = (
            _refine_pivots(points, points[: min(n_leaves, MAX_BRANCHES)])
            if n_leaves > 1
            else (None, [points])
        )
        if len(groups) == 1:
            return Cell(next(cell_ids), points)
        if n_leaves <= MAX_BRANCHES:
            return Region(pivots, [Cell(next(cell_ids), group) for group in groups])
        return Region(
            pivots,
            [
                build_tree(group, round(n_leaves * len(group) / len(points)))
                for group in groups
            ],
        )

    return build_tree(sample, n_cells)


def get_leaf_cells(tree: SpaceTree) -> list[Cell]:
    """Return all leaf cells of the tree."""
    return (
        [tree]
        if isinstance(tree, Cell)
        else [cell for child in tree.parts for cell in get_leaf_cells(child)]
    )


def _refine_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run a few k-means iterations and return the pivots with their points, dropping empty clusters."""
    for iteration in range(_PIVOT_ITERATIONS + 1):
        batches = np.split(points, range(_BATCH_POINTS, len(points), _BATCH_POINTS))
        nearest = np.concatenate(
            [squared_distances(batch, pivots)[0].argmin(axis=1) for batch in batches]
        )
        used = np.unique(nearest)
        groups = [points[nearest == pivot_idx] for pivot_idx in used]
        pivots = (
            np.array([group.mean(axis=0) for group in groups])
            if iteration < _PIVOT_ITERATIONS
            else pivots[used]
        )
    return pivots, groups


def find_nearest_cells(
    tree: SpaceTree, points: np.ndarray, n_cells: int
) -> CellAssignments:
    """Assign each point to its ``n_cells`` nearest cells. With ``n_cells=1``, this is the cell containing it."""

    def traverse(
        node: SpaceTree, rows: np.ndarray, node_dists: np.ndarray
    ) -> Iterator[tuple[Cell, np.ndarray, np.ndarray]]:
        if isinstance(node, Cell):
            yield node, rows, node_dists
            return
        sq_dists = squared_distances(points[rows], node.pivots)[0]
        n_probes = min(n_cells, len(node.parts))
        is_selected = (
            sq_dists <= np.partition(sq_dists, n_probes - 1, axis=1)[:, [n_probes - 1]]
        ).T.copy()
        for branch in np.flatnonzero(is_selected.any(axis=1)):
            indices = np.flatnonzero(is_selected[branch])
            yield from traverse(
                node.parts[branch], rows[indices], sq_dists[indices, branch]
            )

    cells, rows, cell_dists = zip(
        *traverse(tree, np.arange(len(points)), np.zeros(len(points)))
    )
    is_nearest = rank_in_row(np.concatenate(rows), np.concatenate(cell_dists)) < n_cells
    masks = np.split(
        is_nearest, np.cumsum([len(cell_rows) for cell_rows in rows[:-1]], dtype=int)
    )
    return [
        (cell, cell_rows[mask]) for cell, cell_rows, mask in zip(cells, rows, masks)
    ]


def find_cells_within_radius(
    tree: SpaceTree, points: np.ndarray, radius: np.ndarray
) -> CellAssignments:
    """Assign each point to every cell that may contain a neighbour within its ``radius``."""

    def traverse(
        node: SpaceTree, rows: np.ndarray
    ) -> Iterator[tuple[Cell, np.ndarray]]:
        if isinstance(node, Cell):
            yield node, rows
            return
        # A point's distance to another child is at least its distance to the hyperplane bisecting their pivots.
        sq_dists, error_bounds = squared_distances(points[rows], node.pivots)
        pivot_sq_dists, pivot_error_bounds = squared_distances(node.pivots, node.pivots)
        pivot_dists = np.sqrt(pivot_sq_dists + pivot_error_bounds[:, None])[
            sq_dists.argmin(axis=1)
        ]
        tolerance = 8 * (error_bounds[:, None] + pivot_error_bounds.max())
        in_range = (
            sq_dists - sq_dists.min(axis=1, keepdims=True)
            <= 2 * pivot_dists * radius[rows, None] + tolerance
        )
        for branch in np.flatnonzero(in_range.any(axis=0)):
            yield from traverse(node.parts[branch], rows[in_range[:, branch]])

    return list(traverse(tree, np.arange(len(points))))


def rank_in_row(rows: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank, partitioned by ``rows`` and sorted by ``order``."""
    sort_indices = np.lexsort((*order[::-1], rows))
    ranks = np.empty(len(rows), int)
    ranks[sort_indices] = np.arange(len(rows)) - np.searchsorted(
        rows[sort_indices], rows[sort_indices]
    )
    return ranks
