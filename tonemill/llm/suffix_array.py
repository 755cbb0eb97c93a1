"""Suffix array utilities for finding token spans shared by multiple pages."""

import numpy as np

from tonemill.llm.tasks import distinct


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix start positions sorted by their first ``depth`` tokens, and each suffix's rank in that order.

    Uses prefix doubling (Manber and Myers, 1993), stopping at ``depth``: any longer repeat is a chain of overlapping
    repeats of that length. Suffixes of equal rank are adjacent in the array and share at least ``depth`` tokens.
    """
    ranks, sorted_depth = tokens.astype(np.int64), 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] += ranks[step:] + 1
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0) - 1
        sorted_depth += step
        if sorted_depth >= depth:
            return order, ranks


def count_sharing_pages(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each token, the maximum distinct page count over the n-grams of ``length`` tokens that cover it.

    Args:
        tokens: the concatenated pages, each terminated by a unique sentinel token.
        page_ids: the page id of each token.
    """
    order, ranks = suffix_array(tokens, length)
    sorted_ranks = ranks[order]
    is_repeated = np.bincount(sorted_ranks)[sorted_ranks] > 1
    rank_page_pairs = distinct(
        sorted_ranks[is_repeated] << 32 | page_ids[order[is_repeated]]
    )
    return max_over_covering_ngrams(
        np.maximum(np.bincount(rank_page_pairs >> 32, minlength=len(tokens)), 1)[ranks],
        length,
    )


def find_distinct_ngrams(
    tokens: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position per distinct n-gram of ``length`` tokens, and the n-gram index at each position."""
    order, ranks = suffix_array(tokens, length)
    return order[np.diff(ranks[order], prepend=-1) > 0], ranks


def max_over_covering_ngrams(values_by_start: np.ndarray, length: int) -> np.ndarray:
    """Return, for each token, the maximum value over the n-grams of ``length`` tokens that cover it."""
    max_values = values_by_start.copy()
    for shift in range(1, length):
        np.maximum(max_values[shift:], values_by_start[:-shift], out=max_values[shift:])
    return max_values
