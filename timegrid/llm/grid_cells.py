"""Exact nearest-neighbour search that caches the candidate entries for each cell of a coarse grid.

An entry is *dominated* in a cell if its minimum distance to the cell's bounding box exceeds another entry's maximum.
It cannot be nearest to any point in the box, even in a tie, so distances are computed only for the remaining entries.
"""

from __future__ import annotations

import math

import numpy as np

from timegrid.llm.hashing import hash_columns
from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Well above the relative error of double-precision sums, so that rounding never prunes a valid candidate.
_ROUNDING_TOLERANCE = 1e-9


class CellSearch:
    """Nearest-neighbour search over integer ``entries``, using a direct-mapped cache of up to ``slots`` cells."""

    def __init__(
        self, entries: np.ndarray, cell_width: int, slots: int = 1 << 14
    ) -> None:
        self.entries = entries
        self.cell_width = cell_width
        self.cells_worked_out = self.distances_measured = 0
        self._cells = np.zeros((slots, entries.shape[1]), np.int32)
        self._candidates = np.zeros((slots, len(entries)), bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and its squared distance. Ties go to the lowest index."""
        point_idx, entry_idx = np.divmod(
            np.flatnonzero(self.candidates(points // self.cell_width)),
            len(self.entries),
        )
        distances = _squared_norms(
            points.take(point_idx, axis=0) - self.entries.take(entry_idx, axis=0)
        )
        self.distances_measured += len(distances)
        starts = np.searchsorted(point_idx, np.arange(len(points)))
        minima = np.minimum.reduceat(distances, starts)
        return (
            np.minimum.reduceat(
                np.where(distances == minima[point_idx], entry_idx, len(self.entries)),
                starts,
            ),
            minima,
        )

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the non-dominated entries for each cell. An occupied cache slot always has at least one."""
        slots = (hash_columns(cells.T) % len(self._cells)).view(np.int64)
        is_candidate = self._candidates[slots]
        misses = np.flatnonzero(
            (self._cells[slots] != cells).any(axis=1) | ~is_candidate.any(axis=1)
        )
        # If several uncached cells hash to the same slot, load one per iteration.
        while len(misses):
            to_load = misses[np.unique(slots[misses], return_index=True)[1]]
            self._cells[slots[to_load]] = cells[to_load]
            self._candidates[slots[to_load]] = self._undominated(cells[to_load])
            is_candidate[misses] = self._candidates[slots[misses]]
            misses = misses[(self._cells[slots[misses]] != cells[misses]).any(axis=1)]
        return is_candidate

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Prune the prefiltered entries using their minimum and maximum distances to each cell's bounding box."""
        self.cells_worked_out += len(cells)
        corners = cells * self.cell_width
        edge = self.cell_width - 1
        is_candidate = self._within_reach(corners + edge / 2, edge / 2)
        cell_idx, entry_idx = np.divmod(np.flatnonzero(is_candidate), len(self.entries))
        deltas = corners.take(cell_idx, axis=0) - self.entries.take(entry_idx, axis=0)
        max_deltas = np.maximum(deltas + edge, -deltas)
        min_deltas = np.maximum(max_deltas - edge, 0)
        upper_bounds = np.minimum.reduceat(
            _squared_norms(max_deltas), np.searchsorted(cell_idx, np.arange(len(cells)))
        )
        is_candidate[cell_idx, entry_idx] = (
            _squared_norms(min_deltas) <= upper_bounds[cell_idx]
        )
        return is_candidate

    def _within_reach(self, centres: np.ndarray, half_edge: float) -> np.ndarray:
        """Prefilter with one matrix product, pruning entries that are dominated across each cell's bounding sphere."""
        entries = self.entries.astype(float)
        centre_sq_norms = _squared_norms(centres)
        entry_sq_norms = _squared_norms(entries)
        # Squared distances, minus the squared norm of the centre.
        distances = centres @ (-2 * entries.T) + entry_sq_norms
        upper_bounds = _squared_norms(
            np.abs(centres - entries[distances.argmin(axis=1)]) + half_edge
        )
        sq_radii = (
            np.sqrt(upper_bounds) + half_edge * math.sqrt(centres.shape[1])
        ) ** 2
        margin = _ROUNDING_TOLERANCE * (
            sq_radii + centre_sq_norms + entry_sq_norms.max()
        )
        return distances <= (sq_radii + margin - centre_sq_norms)[:, None]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
