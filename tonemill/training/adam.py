"""Adam (Kingma and Ba, 2015) with an L2 penalty that is added to the gradient.

The optimizer state is an array with three slots along its first axis: the parameters and their first and second
moment estimates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

VALUES, MEAN, SQUARE = range(3)
NUM_STATE_SLOTS = 3

_BETA_1 = 0.9
_BETA_2 = 0.999
_EPSILON = 1e-8
_ROWS_PER_CHUNK = 256
# During warm-up, each step increases the learning rate by this fraction of its initial value.
_WARM_UP_SLOPE = 0.25


def create_initial_state(values: np.ndarray) -> np.ndarray:
    """Create the optimizer state for ``values``, with both moments initialized to zero."""
    return np.stack([values, np.zeros_like(values), np.zeros_like(values)])


@dataclass(frozen=True)
class Adam:
    """Adam hyperparameters and update rules. Updates modify a caller-owned state array in place.

    Attributes:
        growth: the multiple of ``learning_rate`` reached at the end of the linear warm-up.
    """

    learning_rate: float = 1e-3
    l2: float = 1e-4
    growth: float = 1

    def rate(self, step: int) -> float:
        """Return the learning rate at ``step`` (1-based)."""
        return self.learning_rate * min(self.growth, 1 + _WARM_UP_SLOPE * (step - 1))

    def update(self, state: np.ndarray, step: int, gradient: np.ndarray) -> None:
        """Apply the update for ``step`` (1-based) in place."""
        self._descend(state, step, state[VALUES] * self.l2 + gradient)

    def update_rows(
        self, state: np.ndarray, step: int, gradient: np.ndarray, rows: np.ndarray
    ) -> None:
        """Update a matrix with a sparse gradient for the ascending indices ``rows``. L2 applies to all rows."""
        chunk_starts = np.arange(0, state.shape[1], _ROWS_PER_CHUNK)
        offsets = rows % _ROWS_PER_CHUNK
        for chunk_start, (start, end) in zip(
            chunk_starts.tolist(),
            pairwise([*rows.searchsorted(chunk_starts).tolist(), len(rows)]),
        ):
            chunk = state[:, chunk_start : chunk_start + _ROWS_PER_CHUNK]
            total_gradient = chunk[VALUES] * self.l2
            total_gradient[offsets[start:end]] += gradient[start:end]
            self._descend(chunk, step, total_gradient)

    def decay(
        self, state: np.ndarray, steps: range, is_idle: np.ndarray | bool = True
    ) -> None:
        """Apply several updates to the idle rows of a matrix, whose only gradient is the L2 penalty.

        A row whose values and first moment have reached zero, as a rare word's do between occurrences, stays at zero.
        Only its second moment decays.
        """
        is_nonzero = state[:SQUARE].any(axis=(0, 2))
        for chunk in _iter_row_chunks(state, np.flatnonzero(is_idle & is_nonzero)):
            for step in steps:
                self._descend(chunk, step, chunk[VALUES] * self.l2)
        for second_moments in _iter_row_chunks(
            state[SQUARE:], np.flatnonzero(is_idle & ~is_nonzero)
        ):
            for _ in steps:
                second_moments *= _BETA_2

    def _descend(self, state: np.ndarray, step: int, buffer: np.ndarray) -> None:
        """Apply one Adam step. ``buffer`` holds the total gradient and is overwritten to avoid allocations."""
        values = state[VALUES]
        first_moment = state[MEAN]
        second_moment = state[SQUARE]
        buffer *= 1 - _BETA_1
        first_moment *= _BETA_1
        first_moment += buffer
        np.square(buffer, out=buffer)
        buffer *= (1 - _BETA_2) / (1 - _BETA_1) ** 2
        second_moment *= _BETA_2
        second_moment += buffer

        bias_correction2_sqrt = math.sqrt(1 - _BETA_2**step)
        np.sqrt(second_moment, out=buffer)
        buffer += _EPSILON * bias_correction2_sqrt
        np.divide(first_moment, buffer, out=buffer)
        buffer *= self.rate(step) * bias_correction2_sqrt / (1 - _BETA_1**step)
        values -= buffer


def _iter_row_chunks(state: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield copies of ``rows`` in chunks that fit the CPU cache, writing each back after the caller modifies it."""
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        indices = rows[start : start + _ROWS_PER_CHUNK]
        yield (chunk := state.take(indices, axis=1))
        state[:, indices] = chunk
