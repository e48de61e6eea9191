"""Vectorized constant-time range minimum queries (Bender and Farach-Colton, 2000)."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Sparse table where ``levels[k, i]`` is the minimum of ``values[i : i + 2 ** k]``, clipped to the array's end."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self.levels = np.tile(values, (self.size.bit_length(), 1))
        for level in range(1, len(self.levels)):
            half = 1 << level - 1
            prev_level = self.levels[level - 1]
            self.levels[level] = np.append(
                np.minimum(prev_level[:-half], prev_level[half:]), prev_level[-half:]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty half-open range ``[start, end)``."""
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self.levels[level, starts], self.levels[level, ends - (1 << level)]
        )

    def next_below(self, positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Binary search for the first index after each position with a value below its limit; ``size`` if not found."""
        indices = positions + 1
        for level in reversed(range(len(self.levels))):
            can_skip = self.levels[level, np.minimum(indices, self.size - 1)] >= limits
            indices = np.minimum(indices + can_skip * (1 << level), self.size)
        return indices

    def last_below(self, positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Binary search for the last index at or before each position with a value below its limit; -1 if not found."""
        indices = positions
        for level in reversed(range(len(self.levels))):
            start = indices + 1 - (1 << level)
            can_skip = (start >= 0) & (
                self.levels[level, np.maximum(start, 0)] >= limits
            )
            indices = indices - can_skip * (1 << level)
        return indices
