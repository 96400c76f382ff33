"""Cover trees (Beygelzimer, Kakade and Langford, 2006) over unit vectors, with dual-tree range search."""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distances computed from dot products have rounding errors of up to about 1e-8, so pad bounds by a much larger margin.
DISTANCE_TOLERANCE = 1e-6

_NET_BATCH_SIZE = 128


class CoverTree(NamedTuple):
    """A cover tree stored as node arrays in breadth-first order. Each point is the centre of exactly one leaf.

    A node's children form an epsilon-net of its points at half its scale, and the first child shares its centre.
    Scales that produce no split are skipped. A leaf lists itself as its only child.
    """

    centre: np.ndarray
    # Maximum distance from a node's centre to any point in its subtree.
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        counts = self.n_children[nodes]
        return np.repeat(
            self.first_child[nodes] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())

    def outline(self, max_nodes: int) -> np.ndarray:
        """Return the deepest level with at most ``max_nodes`` nodes. Their bounding balls cover all points."""
        level = np.array([0])
        while len(level) < len(next_level := self.children(level)) <= max_nodes:
            level = next_level
        return level


def build_cover_tree(points: np.ndarray) -> CoverTree:
    nodes, queue = [], deque([np.arange(len(points))])
    while queue:
        members = queue.popleft()
        if len(members) == 1:
            nodes.append((members[0], 0.0, len(nodes), 1))
            continue
        radius = distances(points[members[:1]], points[members]).max()
        if radius <= DISTANCE_TOLERANCE:
            groups = list(members[:, None])
        else:
            groups = [
                members[group]
                for group in _build_epsilon_net(
                    points[members],
                    2 ** np.ceil(np.log2(radius)) / 2 - DISTANCE_TOLERANCE / 4,
                )
            ]
        nodes.append((members[0], radius, len(nodes) + 1 + len(queue), len(groups)))
        queue += groups
    return CoverTree(*map(np.array, zip(*nodes)))


def find_pairs_within_radius(
    left: CoverTree,
    left_points: np.ndarray,
    right: CoverTree,
    right_points: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each left-right point pair within ``max_distance + DISTANCE_TOLERANCE`` exactly once.

    Pairs come in batches of two index arrays. Both trees are traversed together, and a node pair is pruned
    if its centres are farther apart than the sum of both radii and ``max_distance``.
    """
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_node, right_nodes = stack.pop()
        left_children, right_children = left.children(left_node), right.children(
            right_nodes
        )
        lower_bounds = distances(
            left_points[left.centre[left_children]],
            right_points[right.centre[right_children]],
        )
        lower_bounds -= right.radius[right_children]
        is_candidate = (
            lower_bounds
            <= (left.radius[left_children] + max_distance + DISTANCE_TOLERANCE)[:, None]
        )
        are_leaves = np.outer(
            left.n_children[left_children] == 1, right.n_children[right_children] == 1
        )
        rows, columns = np.nonzero(is_candidate & are_leaves)
        yield left.centre[left_children[rows]], right.centre[right_children[columns]]
        to_expand = is_candidate & ~are_leaves
        stack += (
            (left_children[[row]], right_children[to_expand[row]])
            for row in np.flatnonzero(to_expand.any(axis=1))
        )


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between the unit vectors in ``a`` and ``b``."""
    squared = -2 * a @ b.T
    squared += 2
    return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)


def _build_epsilon_net(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Group points around covering centres that are more than ``radius`` apart. Each group lists its centre first."""
    assigned_centres = np.empty(len(points), int)
    uncovered = np.arange(len(points))
    while len(uncovered):
        within_radius = (
            distances(points[uncovered[:_NET_BATCH_SIZE]], points[uncovered]) <= radius
        )
        is_unassigned = np.ones(len(uncovered), bool)
        for candidate, covered in enumerate(within_radius):
            if is_unassigned[candidate]:
                covered[candidate] = True
                assigned_centres[uncovered[covered & is_unassigned]] = uncovered[
                    candidate
                ]
                is_unassigned &= ~covered
        uncovered = uncovered[is_unassigned]
    order = np.argsort(assigned_centres, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(assigned_centres[order])) + 1)
