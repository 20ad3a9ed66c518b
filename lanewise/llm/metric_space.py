"""Metric-space partitioning for the Jaccard join: pivots, Voronoi regions and windows within one cell.

Jaccard distance is a metric. If two sets are within ``radius`` of each other and have different nearest
pivots, then by the triangle inequality each is at most ``2 * radius`` further from the other's pivot
than from its own. The join therefore decomposes into one join per region, plus one per pair of regions
over the sets in those boundary windows (Jacox and Samet, 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lanewise.llm.batches import sizes_to_offsets, concat_ranges, run_bounds
from lanewise.llm.cells import BOTH, LEFT, RIGHT, get_side_indices

# Floating-point tolerance for distance bounds. Borderline pairs are checked with exact integer arithmetic.
_EPSILON = 1e-9
_COLUMNS_PER_PRODUCT = 2048
_LEAF_PAIRS = 4096
_MAX_DEPTH = 3


@dataclass(frozen=True)
class Sets:
    """Sorted integer sets, stored contiguously in a flat array."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> "Sets":
        """Build sets from an Arrow column of sorted lists."""
        lists = column.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            lists.value_lengths().to_numpy().astype(np.int64),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, indices: np.ndarray | list[int]) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.values[concat_ranges(sizes_to_offsets(self.sizes)[indices], sizes)],
            sizes,
        )

    def consensus(self) -> np.ndarray:
        """Return the values present in more than half of the sets."""
        values, counts = np.unique(self.values, return_counts=True)
        return values[2 * counts > len(self)]

    def holding(self, value: int) -> np.ndarray:
        """Return a mask of the sets that contain ``value``."""
        return (
            np.diff(
                sizes_to_offsets(self.values == value)[sizes_to_offsets(self.sizes)]
            )
            > 0
        )

    def distances_to(self, pivot: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance from each set to the sorted ``pivot``. All sets must be non-empty."""
        _, found = self._find_in(pivot)
        intersection_sizes = np.add.reduceat(
            found, sizes_to_offsets(self.sizes)[:-1], dtype=np.int64
        )
        return 1 - intersection_sizes / (self.sizes + len(pivot) - intersection_sizes)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise intersection sizes of the ``left`` and ``right`` sets. Not valid for self-pairs."""
        left_sets, right_sets = self[left], self[right]
        values, counts = np.unique(
            self[np.union1d(left, right)].values, return_counts=True
        )
        shared_values = values[counts > 1]
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for left_matrix, right_matrix in zip(
            left_sets._indicators(shared_values), right_sets._indicators(shared_values)
        ):
            on_both_sides = left_matrix.any(axis=0) & right_matrix.any(axis=0)
            intersection_sizes += (
                left_matrix[:, on_both_sides] @ right_matrix[:, on_both_sides].T
            ).astype(np.int64)
        return intersection_sizes

    def _find_in(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.minimum(np.searchsorted(targets, self.values), len(targets) - 1)
        return positions, targets[positions] == self.values

    def _indicators(self, targets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the set-by-value indicator matrix for ``targets`` in column blocks of bounded width."""
        if not len(targets):
            return
        positions, found = self._find_in(targets)
        set_indices = np.repeat(np.arange(len(self)), self.sizes)[found]
        positions = positions[found]
        for start in range(0, len(targets), _COLUMNS_PER_PRODUCT):
            width = min(_COLUMNS_PER_PRODUCT, len(targets) - start)
            in_block = (positions >= start) & (positions < start + width)
            matrix = np.zeros((len(self), width), np.float32)
            matrix[set_indices[in_block], positions[in_block] - start] = 1
            yield matrix


@dataclass(frozen=True)
class JaccardSpace:
    """Matches sets with a Jaccard similarity of at least ``percent``, using up to ``pivots`` pivots per split."""

    percent: int
    pivots: int

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance at which two sets match."""
        return 1 - self.percent / 100

    def choose_pivots(self, sets: Sets) -> tuple[list[np.ndarray], np.ndarray]:
        """Return pivots that lie outside each other's windows, and the set-by-pivot distance matrix.

        If all sets are close to the first, it is the only pivot, since no other could separate them.
        """
        pivots, distances = [], []
        uncovered = np.ones(len(sets), bool)
        while uncovered.any() and len(pivots) < self.pivots:
            pivots.append(sets[[uncovered.argmax()]].values)
            distances.append(sets.distances_to(pivots[-1]))
            uncovered &= distances[-1] > 2 * self.radius + _EPSILON
        return pivots, np.column_stack(distances)

    def regions(self, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's nearest pivot (ties broken round-robin) and a mask of the windows containing it."""
        n_sets, n_pivots = distances.shape
        min_distances = distances.min(axis=1, keepdims=True)
        tie_breaker = (np.arange(n_pivots) + np.arange(n_sets)[:, None]) % n_pivots
        region_ids = np.where(distances == min_distances, tie_breaker, n_pivots).argmin(
            axis=1
        )
        return region_ids, distances <= min_distances + 2 * self.radius + _EPSILON

    def core(self, sample: Sets, sets: Sets) -> np.ndarray:
        """Return a mask of the sets within half the radius of one pivot, which therefore all match each other.

        The pivot is the consensus of ``sample``, since it is more central than any individual set.
        """
        pivot = sample.consensus()
        return (
            sets.distances_to(pivot) < self.radius / 2 - _EPSILON
            if len(pivot)
            else np.zeros(len(sets), bool)
        )

    def links(self, sets: Sets, side: np.ndarray, depth: int = 0) -> np.ndarray:
        """Return each matching pair in a cell exactly once, as a ``(2, n)`` array of member indices."""
        left, right = get_side_indices(side)
        pairs = [np.empty((2, 0), np.int64)]
        if len(sets) < 2 or not len(left) or not len(right):
            return pairs[0]
        pivots, distances = self.choose_pivots(sets)
        if (
            len(pivots) == 1
            or depth == _MAX_DEPTH
            or (depth and len(left) * len(right) <= _LEAF_PAIRS)
        ):
            return self._verify(sets, distances, left, right)
        member, cell, new_side = assign_to_subcells(*self.regions(distances), side)
        order = np.argsort(cell, kind="stable")
        for start, end in pairwise(run_bounds(cell[order])):
            indices = member[order[start:end]]
            pairs.append(
                indices[
                    self.links(sets[indices], new_side[order[start:end]], depth + 1)
                ]
            )
        return np.hstack(pairs)

    def _verify(
        self, sets: Sets, distances: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Accept or prune pairs by the triangle inequality, then check the rest by exact Jaccard similarity."""
        shape = len(left), len(right)
        is_candidate = (
            left[:, None] < right if left[0] == right[0] else np.ones(shape, bool)
        )
        is_match = np.zeros(shape, bool)
        for pivot_distances in distances.T:
            left_dist = pivot_distances[left, None]
            right_dist = pivot_distances[right]
            is_match |= is_candidate & (left_dist + right_dist < self.radius - _EPSILON)
            is_candidate &= ~is_match & (
                np.abs(left_dist - right_dist) <= self.radius + _EPSILON
            )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if len(rows):
            intersection_sizes = sets.overlaps(left[rows], right[columns])
            union_sizes = (
                sets.sizes[left[rows], None]
                + sets.sizes[right[columns]]
                - intersection_sizes
            )
            block = np.ix_(rows, columns)
            is_match[block] |= is_candidate[block] & (
                100 * intersection_sizes >= self.percent * union_sizes
            )
        rows, columns = np.nonzero(is_match)
        return np.stack([left[rows], right[columns]])


def assign_to_subcells(
    region_ids: np.ndarray, windows: np.ndarray, side: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replicate members into one subcell per region pair, returning each replica's member index, subcell and side.

    Two members that lie in the windows of each other's region are compared in exactly one subcell.
    """
    member, target_region = np.nonzero(windows)
    source_region = region_ids[member]
    side = side[member]
    n_regions = windows.shape[1]
    side = np.where(
        (side != BOTH) | (source_region == target_region),
        side,
        np.where(source_region < target_region, LEFT, RIGHT),
    )
    return (
        member,
        np.where(
            side == RIGHT,
            target_region * n_regions + source_region,
            source_region * n_regions + target_region,
        ),
        side,
    )
