"""T-occurrence search: find the indexed sets that appear in at least T posting lists of a query's elements.

Implements DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches", 2008). A set that appears in ``T`` lists still appears in at least ``T - L`` once the ``L`` longest are
excluded. Only the short lists are therefore merged, and the candidates are probed in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left

import numpy as np

from eventweir.llm.arrays import lengths_to_offsets, search_sorted, concat_ranges

# The paper's cost ratio of a probe to a merge step, which determines how many lists are treated as long.
_PROBE_COST = 0.0085
_MIN_DENSE_LIST_SIZE = 16


class InvertedIndex:
    """Maps each element to a sorted posting list of the sets that contain it. Set ids are zero-based.

    With near-duplicates, most lists contain almost every set. These *dense* lists are stored as their complement.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self._size = len(sets)
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._lengths = np.bincount(list_ids)
        self._crowded = self._lengths > max(self._size // 2, _MIN_DENSE_LIST_SIZE)
        self._stored = np.where(
            self._crowded, self._size - self._lengths, self._lengths
        )
        self._starts = lengths_to_offsets(self._stored)

        postings = list_ids * self._size + np.repeat(
            np.arange(self._size), [len(elements) for elements in sets]
        )
        dense_universe = np.flatnonzero(self._crowded)[
            :, None
        ] * self._size + np.arange(self._size)
        self._entries = np.setxor1d(
            postings, dense_universe.ravel(), assume_unique=True
        )
        self._members = self._entries % self._size

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        """Return the ``allowed`` sets whose overlap with ``query`` meets their entry in ``min_overlaps`` (all >= 1)."""
        _, list_ids = search_sorted(self._elements, query)
        allowed = allowed & (min_overlaps <= len(list_ids))
        if not allowed.any():
            return np.flatnonzero(allowed)
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        threshold = int(min_overlaps[allowed].min())
        n_long_by_cost = int(
            threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)
        )
        n_long = max(
            min(n_long_by_cost, threshold - 1), int(self._crowded[list_ids].sum())
        )

        if n_long < threshold:
            short_ids, long_ids = np.split(list_ids, [len(list_ids) - n_long])
            merged = merge_skip(self._read(short_ids), threshold - n_long)
            candidates, counts = (
                np.array([pair for pair in merged if allowed[pair[0]]], np.int64)
                .reshape(-1, 2)
                .T
            )
        else:
            # The dense lists alone could meet the threshold, so the short lists cannot prune any candidates.
            long_ids = list_ids
            candidates = np.flatnonzero(allowed)
            counts = 0
        return candidates[
            counts + self._probe(long_ids, candidates) >= min_overlaps[candidates]
        ]

    def _read(self, list_ids: np.ndarray) -> list[list[int]]:
        spans = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        return [self._members[start:stop].tolist() for start, stop in spans]

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the given lists that contain each candidate, looking up the smaller side in the larger one."""
        is_dense = self._crowded[list_ids]
        stored_lengths = self._stored[list_ids]
        signs = np.where(is_dense, -1, 1)
        if len(candidates) * len(list_ids) <= stored_lengths.sum():
            found, _ = search_sorted(
                self._entries, list_ids[:, None] * self._size + candidates
            )
            return is_dense.sum() + signs @ found
        found, indices = search_sorted(
            candidates,
            self._members[concat_ranges(self._starts[list_ids], stored_lengths)],
        )
        return is_dense.sum() + np.bincount(
            indices, np.repeat(signs, stored_lengths)[found], len(candidates)
        )


def merge_skip(posting_lists: list[list[int]], threshold: int) -> list[tuple[int, int]]:
    """Return ``(value, list count)`` for each value in at least ``threshold`` of the sorted lists, ordered by value."""
    heap = [
        (values[0], list_id, 0)
        for list_id, values in enumerate(posting_lists)
        if values
    ]
    heapq.heapify(heap)
    matches = []
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            matches.append((value, len(popped)))
            target = value + 1
        else:
            # Skip to the new heap top: smaller values occur only in the popped lists, too few to meet the threshold.
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(posting_lists[list_id], target, position)
            if position < len(posting_lists[list_id]):
                heapq.heappush(
                    heap, (posting_lists[list_id][position], list_id, position)
                )
    return matches
