"""Bin packing for a bounded number of items: best-fit decreasing, improved by local search.

The search swaps items between two underfull bins (one for one, two for one, or a one-way move) whenever that
increases the sum of squared bin loads. This shifts load from the emptier bin to the fuller one until the emptier bin
can be removed (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). A bin is a list of item
indices.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

import numpy as np

MAX_PASSES = 40


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins, open_bins = [], []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        pos = bisect_left(open_bins, (lengths[item], 0))
        if pos == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        slack, bin_id = open_bins.pop(pos)
        bins[bin_id].append(item)
        if slack > lengths[item]:
            insort(open_bins, (slack - lengths[item], bin_id))
    return bins


def improve_packing(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items until the bin count reaches its lower bound, no swap helps, or ``MAX_PASSES`` passes have run."""
    bins = [list(items) for items in bins]
    min_bins = -(-sum(lengths) // capacity)
    for _ in range(MAX_PASSES):
        underfull = [
            items for items in bins if sum(lengths[item] for item in items) < capacity
        ]
        if len(bins) <= min_bins or not _run_swap_pass(underfull, lengths, capacity):
            break
        bins = [items for items in bins if items]
    return bins


def _run_swap_pass(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> bool:
    """Apply each bin's best swap, emptiest first, changing each bin at most once. Return True if any bin changed."""
    slacks = np.array(
        [capacity - sum(lengths[item] for item in items) for items in bins]
    )
    candidates = [_get_swap_candidates(items, lengths) for items in bins]
    bin_ids, sizes = np.array(
        [
            (bin_id, size)
            for bin_id, by_size in enumerate(candidates)
            for size in (0, *by_size)
        ]
    ).T
    # A candidate's size plus its bin's slack is the maximum size that the bin can accept in exchange.
    order = np.argsort(sizes + slacks[bin_ids], kind="stable")
    bin_ids, sizes = bin_ids[order], sizes[order]
    max_sizes = (sizes + slacks[bin_ids]).tolist()

    unchanged = np.ones(len(bins), dtype=bool)
    for source in np.argsort(-slacks, kind="stable").tolist():
        if not unchanged[source]:
            continue
        unchanged[source], slack, swaps = False, int(slacks[source]), []
        for size in candidates[source]:
            # The sum of squared loads increases if the target gains load and ends up fuller than the source was.
            start = bisect_left(max_sizes, size)
            end = bisect_left(max_sizes, size + slack)
            eligible = (sizes[start:end] < size) & unchanged[bin_ids[start:end]]
            if eligible.any():
                best_fit = start + int(eligible.argmax())
                swaps.append(
                    (
                        (size - sizes[best_fit]) * (slack - max_sizes[best_fit] + size),
                        size,
                        best_fit,
                    )
                )
        if not swaps:
            unchanged[source] = True
            continue
        _, size, candidate_idx = max(swaps)
        target = bin_ids[candidate_idx]
        outgoing, incoming = candidates[source][size], candidates[target].get(
            sizes[candidate_idx], ()
        )
        bins[source][:] = [
            *(item for item in bins[source] if item not in outgoing),
            *incoming,
        ]
        bins[target][:] = [
            *(item for item in bins[target] if item not in incoming),
            *outgoing,
        ]
        unchanged[target] = False
    return not unchanged.all()


def _get_swap_candidates(
    items: list[int], lengths: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Map each total length achievable with one or two items to an item or pair with that total."""
    by_length: dict[int, list[int]] = {}
    for item in items:
        by_length.setdefault(lengths[item], []).append(item)
    representatives = [item for group in by_length.values() for item in group[:2]]
    pairs = {
        lengths[a] + lengths[b]: (a, b) for a, b in combinations(representatives, 2)
    }
    return pairs | {lengths[item]: (item,) for item in representatives}
