"""Cover trees over unit vectors, with a dual-tree traversal for finding similar pairs."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tidewatt.llm.arrays import concat_ranges, run_bounds
from tidewatt.llm.vectors import chord_distance

# Upper bound on the rounding error of a distance computed from a cosine.
TOLERANCE = 1e-6

_NODES_PER_BATCH = 128


class Level(NamedTuple):
    """The nodes at one scale. Node ``i`` covers ``order[bounds[i]:bounds[i + 1]]`` within ``radii[i]``."""

    centres: np.ndarray
    radii: np.ndarray
    bounds: np.ndarray


class CoverTree:
    """A cover tree whose scale halves per level from 1 down to ``finest``, with the points as leaves.

    A node shares its centre with its first child. Sibling centres are more than the child scale apart,
    and every point in the node is within that scale of one of them.
    """

    def __init__(self, points: np.ndarray, finest: float) -> None:
        self.points = points
        self.order = np.arange(len(points))
        self.levels: list[Level] = []
        bounds, scale = np.array([0, len(points)]), 1.0
        while scale >= finest:
            self.levels.append(self._split(bounds, scale))
            bounds, scale = self.levels[-1].bounds, scale / 2
        self.levels.append(
            Level(self.order, np.zeros(len(points)), np.arange(len(points) + 1))
        )

    def children(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes`` at level ``depth + 1``."""
        bounds = self.levels[depth].bounds
        child_bounds = self.levels[depth + 1].bounds
        first_child = np.searchsorted(child_bounds, bounds[nodes])
        return concat_ranges(
            first_child, np.searchsorted(child_bounds, bounds[nodes + 1]) - first_child
        )

    def _split(self, bounds: np.ndarray, scale: float) -> Level:
        points = self.points[self.order]
        centre_idx = np.arange(len(points))
        for start, stop in pairwise(bounds.tolist()):
            if stop - start > 1:
                centre_idx[start:stop] = start + _greedy_net(points[start:stop], scale)
        distances = chord_distance(np.einsum("ij,ij->i", points, points[centre_idx]))
        sort_order = np.argsort(centre_idx, kind="stable")
        self.order, child_bounds = self.order[sort_order], run_bounds(
            centre_idx[sort_order]
        )
        return Level(
            self.order[child_bounds[:-1]],
            np.maximum.reduceat(distances[sort_order], child_bounds[:-1]),
            child_bounds,
        )


def _greedy_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Greedily pick uncovered points as centres and return each point's first centre within ``scale``."""
    centre_idx = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        within_scale = (
            points[uncovered[:_NODES_PER_BATCH]] @ points[uncovered].T
            >= 1 - scale**2 / 2
        )
        is_unassigned = np.ones(len(uncovered), dtype=bool)
        for row, is_neighbour in enumerate(within_scale):
            if is_unassigned[row]:
                centre_idx[uncovered[is_neighbour & is_unassigned]] = uncovered[row]
                is_unassigned &= ~is_neighbour
                is_unassigned[row] = False
        uncovered = uncovered[is_unassigned]
    return centre_idx


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs for unit vectors with cosine similarity of at least ``min_cosine``.

    Each pair is yielded exactly once. Both trees are traversed together, and a node pair is pruned when
    the distance between its centres exceeds the sum of its covering radii and the distance threshold,
    since no pair of their descendants can then match.
    """
    if not len(left) or not len(right):
        return
    max_distance = chord_distance(min_cosine) + TOLERANCE
    left_tree = CoverTree(left, max_distance / 2)
    right_tree = CoverTree(right, max_distance / 2)
    stack = [
        (
            0,
            np.arange(len(left_tree.levels[0].centres)),
            np.arange(len(right_tree.levels[0].centres)),
        )
    ]
    while stack:
        depth, left_nodes, right_nodes = stack.pop()
        left_level = left_tree.levels[depth]
        right_level = right_tree.levels[depth]
        right_centres = right[right_level.centres[right_nodes]].T
        for start in range(0, len(left_nodes), _NODES_PER_BATCH):
            batch = left_nodes[start : start + _NODES_PER_BATCH]
            cosines = left[left_level.centres[batch]] @ right_centres
            if depth == len(left_tree.levels) - 1:
                rows, columns = np.nonzero(cosines >= min_cosine)
                yield left_level.centres[batch[rows]], right_level.centres[
                    right_nodes[columns]
                ]
                continue
            is_candidate = chord_distance(cosines) <= left_level.radii[batch, None] + (
                right_level.radii[right_nodes] + max_distance
            )
            if is_candidate.any():
                left_children = left_tree.children(
                    depth, batch[is_candidate.any(axis=1)]
                )
                stack.append(
                    (
                        depth + 1,
                        left_children,
                        right_tree.children(
                            depth, right_nodes[is_candidate.any(axis=0)]
                        ),
                    )
                )
