"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized to a logarithmic level, and its key is inserted once for every level up to that one. A lookup
probes the levels in order until one is missing, so a level is never underestimated, and each level of overestimation
requires another false positive. All bits of an entry are in one 64-bit word, so a probe is a single memory access.
"""

import math
from itertools import count

import numpy as np

from tonemill.llm.words import mix_hashes

_BITS_PER_HASH = 6
_NUM_LEVELS = 90

# Minimum count for each level: 0, 1, 2, 3, 5, 8, 12 and so on, growing by a factor of 1.5.
_LEVEL_LOWER_BOUNDS = [0, 1]
while len(_LEVEL_LOWER_BOUNDS) <= _NUM_LEVELS + 1:
    _LEVEL_LOWER_BOUNDS.append(math.ceil(_LEVEL_LOWER_BOUNDS[-1] * 1.5))
_LEVEL_MIDPOINTS = np.sqrt(
    np.array(_LEVEL_LOWER_BOUNDS[:-1], float)
    * (np.array(_LEVEL_LOWER_BOUNDS[1:], float) - 1)
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map each count to its logarithmic level. Only a count of 0 maps to level 0."""
    return (
        np.searchsorted(_LEVEL_LOWER_BOUNDS[: _NUM_LEVELS + 1], counts, side="right")
        - 1
    )


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the geometric midpoint of each level, which is within 25% of any count in that level."""
    return _LEVEL_MIDPOINTS[levels]


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter from distinct 64-bit keys and their counts, returned as an array of 64-bit words."""
    levels = quantize_counts(counts)
    bitset = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in count(1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        if not len(keys):
            return bitset
        np.bitwise_or.at(bitset, *_hash_to_slots(keys, level, len(bitset)))


def probe_levels(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in the filter."""
    levels = np.zeros(len(keys), np.uint8)
    candidates = np.arange(len(keys))
    for level in range(1, _NUM_LEVELS + 1):
        if not len(candidates):
            break
        slots, masks = _hash_to_slots(keys[candidates], level, len(bitset))
        candidates = candidates[bitset[slots] & masks == masks]
        levels[candidates] = level
    return levels


def _hash_to_slots(
    keys: np.ndarray, level: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix_hashes(keys, level)
    masks = np.zeros_like(hashes)
    for _ in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return (hashes * np.uint64(size) >> (64 - 6 * _BITS_PER_HASH)).astype(
        np.int64
    ), masks
