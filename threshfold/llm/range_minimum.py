"""A sparse table for vectorized range-minimum queries (Bender and Farach-Colton 2000)."""

import numpy as np


class SparseTable:
    """Range-minimum index where ``levels[j][i]`` is the minimum of the ``2 ** j`` values starting at index ``i``."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 * (span := 1 << (len(self.levels) - 1)) <= len(values):
            self.levels.append(
                np.minimum(self.levels[-1][:-span], self.levels[-1][span:])
            )

    def minimum(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty half-open range ``[start, stop)``."""
        minima = np.empty(len(starts), self.levels[0].dtype)
        level_indices = np.frexp(stops - starts)[1] - 1
        for level_index in np.unique(level_indices).tolist():
            level = self.levels[level_index]
            mask = level_indices == level_index
            minima[mask] = np.minimum(
                level[starts[mask]], level[stops[mask] - (1 << level_index)]
            )
        return minima

    def reach_left(self, positions: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each position, return the smallest start where ``[start, position)`` has no value below its threshold."""
        for level_index, level in reversed(list(enumerate(self.levels))):
            candidates = positions - (1 << level_index)
            positions = np.where(
                (candidates >= 0) & (level.take(candidates, mode="clip") >= thresholds),
                candidates,
                positions,
            )
        return positions

    def reach_right(self, positions: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each position, return the largest stop where ``[position, stop)`` has no value below its threshold."""
        for level_index, level in reversed(list(enumerate(self.levels))):
            can_extend = (positions < len(level)) & (
                level.take(positions, mode="clip") >= thresholds
            )
            positions = np.where(can_extend, positions + (1 << level_index), positions)
        return positions
