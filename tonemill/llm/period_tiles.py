"""Tiling of word sequences and detection of periodic run fragments using Z-functions at tile boundaries.

A run with period ``q`` is a span of *matches*: words equal to the word ``q`` positions later. An octave covers the
periods from one power of two up to the next. Its boundaries are spaced so that every run has a *seed*, a few
consecutive matches, at one of them. From that boundary, one Z-function extends the matches forwards and another
backwards (Main and Lorentz, 1984), each only far enough to meet the range covered by the adjacent boundary. A tile
therefore needs only a margin of words around its own boundaries, and fragments of the same run overlap.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tonemill.llm import tasks

_MAX_SEED_LENGTH = 8
_MIN_BOUNDARIES = 8


class Tiles(NamedTuple):
    """The concatenated tiles of one octave.

    Attributes:
        codes: the integer-encoded words. Within a document, equal words have equal codes.
        edges: the start offset of each tile in ``codes``, followed by the end offset of the last tile.
        origins: the index of each tile's first word in its document.
        margins: the number of words before each tile's first boundary.
    """

    codes: np.ndarray
    edges: np.ndarray
    origins: np.ndarray
    margins: np.ndarray


class Octave(NamedTuple):
    """Search parameters for periods in the range ``[lowest, 2 * lowest)``.

    Attributes:
        reach: the minimum number of matches in a run with such a period.
        seed: the number of consecutive matches required to evaluate a boundary.
        spacing: the distance in words between consecutive boundaries.
        stride: the distance in words between the first boundaries of consecutive tiles.
    """

    lowest: int
    reach: int
    seed: int
    spacing: int
    stride: int

    @classmethod
    def of(cls, exponent: int, min_length: int, tile_words: int) -> "Octave":
        min_period = 2**exponent
        min_matches = max(
            min_period, min_length - 2 * min_period + 1, -(-min_length // 2)
        )
        seed_length = min(-(-min_matches // 2), _MAX_SEED_LENGTH)
        spacing = min_matches - seed_length + 1
        return cls(
            min_period,
            min_matches,
            seed_length,
            spacing,
            spacing * max(_MIN_BOUNDARIES, tile_words // spacing),
        )

    def cut(self, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, Tiles]:
        """Split documents of ``counts`` words each into tiles and return each tile's document index and the tiles.

        Documents too short to contain a run produce no tiles.
        """
        num_tiles = np.where(
            counts >= self.lowest + self.reach,
            (counts - self.lowest - self.seed) // self.stride + 1,
            0,
        )
        doc_idx = np.repeat(np.arange(len(counts)), num_tiles)
        boundaries = _concat_ranges(0, num_tiles) * self.stride
        origins = np.maximum(boundaries - self.spacing, 0)
        lengths = (
            np.minimum(
                boundaries + self.stride + self.seed + 2 * self.lowest, counts[doc_idx]
            )
            - origins
        )
        tile_codes = codes[
            _concat_ranges(tasks.lengths_to_offsets(counts)[doc_idx] + origins, lengths)
        ]
        return doc_idx, Tiles(
            tile_codes, tasks.lengths_to_offsets(lengths), origins, boundaries - origins
        )

    def fragments(self, tiles: Tiles) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(tile, period, start, end)`` for each span of matches, as a half-open range in its document."""
        tile_idx, positions = self._seeded_boundaries(tiles)
        for tile_slice in tasks.runs(tile_idx):
            tile = tile_idx[tile_slice.start]
            words, origin = (
                tiles.codes[tiles.edges[tile] : tiles.edges[tile + 1]].tolist(),
                tiles.origins[tile],
            )
            spans = [
                span
                for pos in positions[tile_slice].tolist()
                for span in self._matches_across(words, pos)
            ]
            for period, start, end in _merge_spans(sorted(spans)):
                yield tile, period, origin + start, origin + end

    def _seeded_boundaries(self, tiles: Tiles) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile index and offset of each seeded boundary by vectorizing the first Z-function steps."""
        usable_lengths = (
            np.diff(tiles.edges) - tiles.margins - self.lowest - self.seed + 1
        )
        counts = -(-np.minimum(usable_lengths, self.stride) // self.spacing)
        tile_idx = np.repeat(np.arange(len(counts)), counts)
        offsets = _concat_ranges(0, counts) * self.spacing
        boundaries = (tiles.edges[:-1] + tiles.margins)[tile_idx] + offsets
        period_counts = np.minimum(usable_lengths[tile_idx] - offsets, self.lowest)
        left = np.repeat(boundaries, period_counts)
        right = _concat_ranges(boundaries + self.lowest, period_counts)
        for step in range(self.seed):
            matching = np.flatnonzero(
                tiles.codes[step:][left] == tiles.codes[step:][right]
            )
            left, right = left[matching], right[matching]
        seeded = tasks.distinct(left)
        tile_idx = tile_idx[boundaries.searchsorted(seeded)]
        return tile_idx, seeded - tiles.edges[tile_idx]

    def _matches_across(
        self, words: list[int], boundary: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the spans of matches around a boundary, skipping periods that are multiples of a smaller period."""
        z_forward = z_function(
            words[boundary : boundary + 2 * self.lowest + self.reach], 2 * self.lowest
        )
        periods, min_period = [], 1
        for period in range(self.lowest, len(z_forward)):
            if z_forward[period] >= self.seed:
                while min_period + z_forward[min_period] < period:
                    min_period += 1
                if min_period == period or period % min_period:
                    periods.append(period)
        if not periods:
            return
        pattern = words[max(boundary - self.spacing, 0) : boundary][::-1]
        z_input = [
            *pattern,
            -1,
            *words[boundary + periods[0] - len(pattern) : boundary + periods[-1]][::-1],
            -2,
        ]
        z_backward = z_function(z_input, len(z_input))
        for period in periods:
            start = boundary - z_backward[len(pattern) + 1 + periods[-1] - period]
            end = boundary + z_forward[period]
            if end - start >= self.reach:
                yield period, start, end


def z_function(items: list[int], count: int) -> list[int]:
    """Return the length of the longest common prefix of ``items`` and each of its first ``count`` suffixes."""
    size = len(items)
    z, left, right = [size] * min(count, size), 0, 0
    for i in range(1, len(z)):
        length = min(z[i - left], right - i) if i < right else 0
        if i + length >= right:
            while i + length < size and items[length] == items[i + length]:
                length += 1
            left, right = i, i + length
        z[i] = length
    return z


def _merge_spans(spans: list[tuple[int, int, int]]) -> list[list[int]]:
    merged = []
    for period, start, end in spans:
        if merged and merged[-1][0] == period and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([period, start, end])
    return merged


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = tasks.lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
