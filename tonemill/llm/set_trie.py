"""Jaccard similarity join between two size-bounded blocks of ordered sets, using a prefix tree."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tonemill.llm.tasks import lengths_to_offsets


class OrderedSets(NamedTuple):
    """Sets of integers sorted in a corpus-wide order that puts rare elements first.

    Attributes:
        elements: for each set, the elements that also occur in at least one other set.
        sizes: the full size of each set, including the omitted unique elements, which sort before all others.
    """

    elements: list[np.ndarray]
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "OrderedSets":
        return OrderedSets(
            [self.elements[index] for index in indices], self.sizes[indices]
        )

    def prefixes(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return all prefix elements and the set index of each. Similar sets always share a prefix element."""
        lengths = prefix_lengths(
            np.array(list(map(len, self.elements))), self.sizes, threshold
        )
        prefix_elements = [
            elements[:length] for elements, length in zip(self.elements, lengths)
        ]
        return np.concatenate(prefix_elements), np.repeat(
            np.arange(len(lengths)), lengths
        )


def prefix_lengths(
    shared_counts: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared elements in each set's prefix. Zero means the set cannot match any other."""
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    return np.maximum(shared_counts - min_overlap + 1, 0)


class _Node(NamedTuple):
    """A trie node covering the sets that share a prefix, starting at index ``first`` in sorted order.

    Attributes:
        edge: the elements on the edge from the parent, as indices into the trie's alphabet.
        level: the number of ancestor nodes.
        ending: the number of sets that end at this node. These sort first.
        after: the index of the next node outside this subtree. Nodes are indexed in depth-first order.
    """

    edge: np.ndarray
    level: int
    first: int
    ending: int
    longest_rest: int
    smallest_size: int
    after: int


class SetTrie:
    """A path-compressed prefix tree of ordered sets."""

    def __init__(self, sets: OrderedSets):
        self._order = np.array(
            sorted(
                range(len(sets.sizes)),
                key=lambda i: sets.elements[i].astype(">u8").tobytes(),
            )
        )
        paths, self._sizes = sets.take(self._order)
        self._alphabet, codes = np.unique(np.concatenate(paths), return_inverse=True)
        lengths = np.array(list(map(len, paths)))
        offsets = lengths_to_offsets(lengths)
        lcp = np.array(
            [_common_prefix_length(*pair) for pair in zip(paths, paths[1:])], np.int64
        )

        nodes = []
        range_ends = []
        stack = [(0, len(paths), 0, 0)]
        while stack:
            lo, hi, parent_depth, level = stack.pop()
            depth = lcp[lo : hi - 1].min(initial=lengths[lo])
            n_terminal = int((lengths[lo:hi] == depth).sum())
            edge = codes[offsets[lo] + parent_depth : offsets[lo] + depth]
            nodes.append(
                (
                    edge,
                    level,
                    lo,
                    n_terminal,
                    lengths[lo:hi].max() - depth,
                    self._sizes[lo:hi].min(),
                )
            )
            range_ends.append(hi)
            if (child_start := lo + n_terminal) < hi:
                bounds = [
                    child_start,
                    *(
                        child_start
                        + 1
                        + np.flatnonzero(lcp[child_start : hi - 1] == depth)
                    ),
                    hi,
                ]
                stack += [
                    (start, end, depth, level + 1)
                    for start, end in zip(bounds[-2::-1], bounds[:0:-1])
                ]
        skip_indices = np.searchsorted([node[2] for node in nodes], range_ends).tolist()
        self._nodes = [
            _Node(*node, skip_index) for node, skip_index in zip(nodes, skip_indices)
        ]

    def similar(self, probes: OrderedSets, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of stored sets by probes, true where the Jaccard similarity meets the threshold."""
        is_similar = np.zeros((len(self._sizes), len(probes.sizes)), bool)
        closest_sizes = np.clip(probes.sizes, self._sizes.min(), self._sizes.max())
        smaller = np.minimum(probes.sizes, closest_sizes)
        larger = np.maximum(probes.sizes, closest_sizes)
        candidates = np.flatnonzero(
            smaller * threshold.denominator >= larger * threshold.numerator
        )
        for set_index, matches in (
            self._walk(probes.take(candidates), threshold) if len(candidates) else ()
        ):
            is_similar[self._order[set_index], candidates[matches]] = True
        return is_similar

    def _walk(
        self, probes: OrderedSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie with all probes at once, yielding sorted set indices and their matching probes.

        The overlap with a path is computed once for all sets below it. A probe is pruned when its overlap upper bound
        is too low even for the subtree's smallest set. That bound is the current overlap plus the shorter of the
        probe's remaining suffix and the subtree's longest suffix. Subtrees with no active probes are skipped.
        """
        bitmaps, probe_keys, ends = self._holdings(probes)
        # Sets of sizes x and y with overlap o match if o / (x + y - o) >= n / d, i.e. if o (n + d) >= n (x + y).
        overlap_coef = threshold.numerator + threshold.denominator
        size_coef = threshold.numerator
        stack = [(np.arange(len(ends)), np.zeros(len(ends), np.int64))]
        node_index = 0
        while node_index < len(self._nodes):
            node = self._nodes[node_index]
            active, overlaps = stack[node.level]
            if len(node.edge):
                overlaps = (
                    overlaps
                    + np.unpackbits(bitmaps[node.edge], axis=1).sum(
                        axis=0, dtype=np.int32
                    )[active]
                )
                remaining = ends[active] - probe_keys.searchsorted(
                    active * len(self._alphabet) + node.edge[-1], "right"
                )
                max_overlaps = overlaps + np.minimum(remaining, node.longest_rest)
                can_match = (
                    max_overlaps * overlap_coef
                    >= (probes.sizes[active] + node.smallest_size) * size_coef
                )
                active = active[can_match]
                overlaps = overlaps[can_match]
            if not len(active):
                node_index = node.after
                continue
            for i in range(node.first, node.first + node.ending):
                yield i, active[
                    overlaps * overlap_coef
                    >= (probes.sizes[active] + self._sizes[i]) * size_coef
                ]
            stack[node.level + 1 :] = [(active, overlaps)]
            node_index += 1

    def _holdings(
        self, probes: OrderedSets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index which probes contain each element of the alphabet.

        Returns a probe bitmap per element, a sorted array of (probe, element) keys, and each probe's end offset in it.
        """
        elements = np.concatenate(probes.elements)
        n_probes = len(probes.sizes)
        codes = np.minimum(
            self._alphabet.searchsorted(elements), len(self._alphabet) - 1
        )
        in_alphabet = self._alphabet[codes] == elements
        probe_ids = np.repeat(np.arange(n_probes), list(map(len, probes.elements)))[
            in_alphabet
        ]
        codes = codes[in_alphabet]
        bitmaps = np.zeros((len(self._alphabet), -(-n_probes // 8)), np.uint8)
        np.add.at(
            bitmaps.reshape(-1),
            codes * bitmaps.shape[1] + probe_ids // 8,
            (128 >> probe_ids % 8).astype(np.uint8),
        )
        return (
            bitmaps,
            probe_ids * len(self._alphabet) + codes,
            np.cumsum(np.bincount(probe_ids, minlength=n_probes)),
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return np.append(left[:min_length] != right[:min_length], True).argmax()
