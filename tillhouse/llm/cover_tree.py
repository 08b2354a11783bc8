"""Cover trees over blocks of unit vectors, with dual-tree traversal (Beygelzimer, Kakade and Langford, 2006)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

Pairs = tuple[np.ndarray, np.ndarray]

_TILE_ROWS = 256
# Pruning bounds are computed in float32 and relaxed by far more than its rounding error, so no match is lost.
_COSINE_TOLERANCE = 1e-3


def cosine_to_distance(cosine):
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def distance_to_cosine(distance):
    """Convert Euclidean distance between unit vectors to cosine similarity."""
    return 1 - distance * distance / 2


class Level(NamedTuple):
    """The nodes at one depth, ordered by parent."""

    centres: np.ndarray
    """Index of each node's representative point."""
    radii: np.ndarray
    """Distance from each node's centre to its farthest point."""
    bounds: np.ndarray
    """Offsets of the children of each node in the parent level."""
    nodes: np.ndarray
    """Node index of each point."""


class CoverTree:
    """A cover tree over one or more unit vectors. The covering radius halves at each level, down to ``min_radius``.

    A centre remains a centre on all lower levels, and siblings are separated by more than their level's radius. Below
    the ``min_radius`` level, each point is its own leaf node.
    """

    def __init__(self, points: np.ndarray, min_radius: float):
        self.points = points
        self._rough = points.astype(np.float32)
        self.levels: list[Level] = []
        centres = np.zeros(len(points), np.int64)
        distances = self._add_level(centres)
        for power in reversed(range(math.ceil(math.log2(2 / min_radius)))):
            radius = min_radius * 2**power
            parents = self.levels[-1].nodes
            uncovered = np.flatnonzero(distances > radius)
            uncovered = uncovered[np.argsort(parents[uncovered], kind="stable")]
            for siblings in np.split(
                uncovered, np.flatnonzero(run_start_mask(parents[uncovered]))[1:]
            ):
                self._cover(siblings, radius, centres)
            distances = self._add_level(centres)
        self._add_level(np.arange(len(points)))

    def pairs_with(self, other: CoverTree, threshold: float) -> Iterator[Pairs]:
        """Yield all point pairs with ``other`` whose cosine similarity is at least ``threshold``, in bounded tiles.

        Both trees must have the same ``min_radius`` and are traversed together. A node pair is pruned when the distance
        between its centres exceeds the sum of both covering radii and the threshold distance.
        """
        return self._descend(other, threshold, 1, 0, np.zeros(1, np.int64))

    def _add_level(self, centres: np.ndarray) -> np.ndarray:
        """Append a level that assigns the points to ``centres``, and return each point's distance to its centre."""
        num_points = len(centres)
        parents = (
            self.levels[-1].nodes if self.levels else np.zeros(num_points, np.int64)
        )
        keys, nodes = np.unique(parents * num_points + centres, return_inverse=True)
        non_centres = np.flatnonzero(centres != np.arange(num_points))
        distances = np.zeros(num_points)
        radii = np.zeros(len(keys))
        distances[non_centres] = np.linalg.norm(
            self.points[non_centres] - self.points[centres[non_centres]], axis=1
        )
        # A radius of exactly 0 marks a single point, so a node of duplicate points gets an epsilon radius.
        np.maximum.at(
            radii,
            nodes[non_centres],
            np.maximum(distances[non_centres], np.finfo(float).eps),
        )
        self.levels.append(
            Level(
                keys % num_points,
                radii,
                lengths_to_offsets(np.bincount(keys // num_points)),
                nodes,
            )
        )
        return distances

    def _cover(self, uncovered: np.ndarray, radius: float, centres: np.ndarray) -> None:
        """Greedily select centres from ``uncovered`` until every point is within ``radius`` of a centre."""
        while len(uncovered):
            candidates = uncovered[:_TILE_ROWS]
            is_near = self._rough[candidates] @ self._rough[
                uncovered
            ].T >= distance_to_cosine(radius)
            np.fill_diagonal(is_near, True)
            selected = []
            is_assigned = np.zeros(len(candidates), bool)
            for index in range(len(candidates)):
                if not is_assigned[index]:
                    selected.append(index)
                    is_assigned |= is_near[index, : len(candidates)]
            is_covered = is_near[selected].any(axis=0)
            centres[uncovered[is_covered]] = candidates[selected][
                is_near[selected].argmax(axis=0)[is_covered]
            ]
            uncovered = uncovered[~is_covered]

    def _descend(
        self,
        other: CoverTree,
        threshold: float,
        depth: int,
        node: int,
        other_nodes: np.ndarray,
    ) -> Iterator[Pairs]:
        """Yield the matching pairs under ``node`` and ``other_nodes`` of the other tree, all at level ``depth - 1``."""
        left = self.levels[depth]
        right = other.levels[depth]
        candidates = concat_ranges(
            right.bounds[other_nodes],
            right.bounds[other_nodes + 1] - right.bounds[other_nodes],
        )
        right_centres = other._rough[right.centres[candidates]]
        right_radii = right.radii[candidates]
        for start in range(left.bounds[node], left.bounds[node + 1], _TILE_ROWS):
            children = np.arange(start, min(start + _TILE_ROWS, left.bounds[node + 1]))
            cosines = self._rough[left.centres[children]] @ right_centres.T
            search_radii = cosine_to_distance(threshold) + left.radii[children]
            min_cosines = (
                distance_to_cosine(search_radii + right_radii.max()) - _COSINE_TOLERANCE
            ).astype(np.float32)
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= min_cosines[:, None]), len(candidates)
            )
            in_range = (
                cosines[rows, columns]
                >= distance_to_cosine(search_radii[rows] + right_radii[columns])
                - _COSINE_TOLERANCE
            )
            left_nodes = children[rows[in_range]]
            right_nodes = candidates[columns[in_range]]

            is_leaf_pair = (left.radii[left_nodes] == 0) & (
                right.radii[right_nodes] == 0
            )
            if is_leaf_pair.any():
                point_pairs = (
                    left.centres[left_nodes[is_leaf_pair]],
                    right.centres[right_nodes[is_leaf_pair]],
                )
                yield self._confirm(other, threshold, *point_pairs)
            left_nodes = left_nodes[~is_leaf_pair]
            right_nodes = right_nodes[~is_leaf_pair]
            run_starts = np.flatnonzero(run_start_mask(left_nodes))
            for child, child_candidates in zip(
                left_nodes[run_starts], np.split(right_nodes, run_starts[1:])
            ):
                yield from self._descend(
                    other, threshold, depth + 1, child, child_candidates
                )

    def _confirm(
        self,
        other: CoverTree,
        threshold: float,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> Pairs:
        """Return the candidate point pairs that meet the threshold in double precision."""
        rows, row_inverse = np.unique(left_indices, return_inverse=True)
        columns, column_inverse = np.unique(right_indices, return_inverse=True)
        is_match = (self.points[rows] @ other.points[columns].T)[
            row_inverse, column_inverse
        ] >= threshold
        return left_indices[is_match], right_indices[is_match]
