"""Find all word pairs at edit distance 1 by scanning sorted lists (Shang and Merrett, 1996).

Each query word is compared with the candidates that follow it in its list. The edit distance matrix is computed one row
per candidate character, restricted to the three-cell diagonal band that can be within distance 1. A candidate reuses
the rows for the prefix it shares with its predecessor. Once a whole row exceeds distance 1, all candidates with that
prefix are pruned. Scans are vectorized across query words, with each NumPy step computing one row for each of them.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tonemill.llm.tasks import lengths_to_offsets

# Distances at or above this value are treated as infinite.
_MAX_DISTANCE = 2
_SCAN_BATCH_SIZE = 16_384


class EditPairs(NamedTuple):
    """Index pairs of words at edit distance 1, and whether the edit appends a character to the first word."""

    first: np.ndarray
    second: np.ndarray
    appends: np.ndarray


class SortedWordLists:
    """Concatenated lists of distinct, non-empty words, each sorted by code point.

    Args:
        is_list_start: boolean mask marking the first word of each list.

    Attributes:
        rows_filled: number of edit distance matrix rows computed so far.
    """

    def __init__(self, words: Sequence[str], is_list_start: np.ndarray):
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = lengths_to_offsets(self._lengths)
        # Pad the buffer because the band can read a few characters past the last word.
        self._letters = np.frombuffer(
            "".join([*words, "\0" * 3]).encode("utf-32-le"), np.uint32
        )
        self._stops = np.append(np.flatnonzero(is_list_start), len(words))[
            np.cumsum(is_list_start)
        ]
        self._shared = self._adjacent_prefixes(is_list_start)
        self._skips = self._range_ends()
        self.rows_filled = 0

    def near_pairs(self) -> Iterator[EditPairs]:
        """Yield batches of unique pairs within a list that differ by one inserted, deleted or replaced code point."""
        queries = np.flatnonzero(np.arange(len(self._stops)) + 1 < self._stops)
        for batch_start in range(0, len(queries), _SCAN_BATCH_SIZE):
            yield from self._scan(queries[batch_start : batch_start + _SCAN_BATCH_SIZE])

    def _adjacent_prefixes(self, is_list_start: np.ndarray) -> np.ndarray:
        """Return the length of each word's longest common prefix (LCP) with the previous word in its list."""
        lcp = np.zeros(len(is_list_start) + 1, np.int64)
        active = np.flatnonzero(~is_list_start)
        depth = 0
        while len(active):
            is_match = (
                self._letters[self._starts[active] + depth]
                == self._letters[self._starts[active - 1] + depth]
            )
            active = active[is_match & (self._lengths[active - 1] > depth)]
            depth += 1
            lcp[active] = depth
        return lcp

    def _range_ends(self) -> np.ndarray:
        """Return a skip pointer for each prefix of each word: the index of the next word without that prefix."""
        indices = np.arange(len(self._lengths))
        skips = np.repeat(indices + 1, self._lengths)
        for depth in range(self._shared.max()):
            indices = indices[self._lengths[indices] > depth]
            is_range_end = self._shared[indices + 1] <= depth
            skips[self._starts[indices] + depth] = (
                indices[is_range_end][np.cumsum(is_range_end) - is_range_end] + 1
            )
        return skips

    def _scan(self, queries: np.ndarray) -> Iterator[EditPairs]:
        """Yield the pairs at edit distance 1 for a batch of query word indices.

        Row d holds the distances from the candidate's first d characters to the query's first d - 1, d and d + 1.
        """
        letters = self._letters
        starts = self._starts
        lengths = self._lengths
        row_offsets = lengths_to_offsets(lengths[queries] + 3)
        lower_diag, main_diag, upper_diag = band = np.empty(
            (3, row_offsets[-1]), np.int8
        )
        band[:, row_offsets[:-1]] = [[_MAX_DISTANCE], [0], [1]]
        row_offsets = row_offsets[:-1]
        candidates = queries + 1
        depth = np.zeros(len(queries), np.int64)
        while len(queries):
            self.rows_filled += len(queries)
            candidate_pos = starts[candidates] + depth
            query_pos = starts[queries] + depth
            prev_row = row_offsets + depth
            remaining = lengths[queries] - depth
            letter = letters[candidate_pos]
            prev_main = main_diag[prev_row]
            prev_upper = upper_diag[prev_row]
            lower = np.minimum(
                lower_diag[prev_row] + (letters[query_pos - 1] != letter), prev_main + 1
            )
            main = np.minimum(
                prev_main + (letters[query_pos] != letter),
                np.minimum(prev_upper, lower) + 1,
            )
            upper = np.minimum(
                prev_upper + (letters[query_pos + 1] != letter), main + 1
            )
            for min_remaining, (cells, diagonal) in enumerate(
                zip((lower, main, upper), band)
            ):
                cells[remaining < min_remaining] = _MAX_DISTANCE
                diagonal[prev_row + 1] = cells

            is_complete = lengths[candidates] == depth + 1
            finished = np.flatnonzero(is_complete & (remaining <= 2))
            distances = np.choose(
                remaining[finished],
                [lower[finished], main[finished], upper[finished]],
                mode="clip",
            )
            if len(matches := finished[distances == 1]):
                yield EditPairs(
                    queries[matches],
                    candidates[matches],
                    (remaining[matches] == 0) & (prev_main[matches] == 0),
                )

            is_pruned = np.minimum(np.minimum(lower, main), upper) >= _MAX_DISTANCE
            candidates = np.where(
                is_pruned, self._skips[candidate_pos], candidates + is_complete
            )
            depth = np.where(
                is_pruned | is_complete, self._shared[candidates], depth + 1
            )
            if not (is_active := candidates < self._stops[queries]).all():
                queries = queries[is_active]
                row_offsets = row_offsets[is_active]
                candidates = candidates[is_active]
                depth = depth[is_active]
