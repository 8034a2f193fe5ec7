"""Greedy string tiling of two sequences of hashed words.

Based on Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from eventweir.llm.arrays import search_sorted
from eventweir.llm.words import HASH_BASE


class Tile(NamedTuple):
    """A contiguous span of words common to both sequences."""

    item_start: int
    text_start: int
    length: int


class _HashedSequence:
    """A word sequence that tracks marked words and computes the Karp-Rabin hash of any window in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), dtype=bool)
        self._powers = np.full(len(words), HASH_BASE, dtype=np.uint64).cumprod()
        inverse_powers = np.full(
            len(words), pow(HASH_BASE, -1, 1 << 64), dtype=np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, dtype=np.uint64), (words * inverse_powers).cumsum()]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all windows that contain no marked word."""
        cum_marked = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(cum_marked[length:] == cum_marked[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._powers[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked. No existing tile is shorter, so checking the endpoints is enough."""
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(
    item_words: np.ndarray, text_words: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked words until no match of at least ``min_length`` words remains.

    Ties are broken by earliest position in the item, then by earliest position in the text.
    """
    item = _HashedSequence(item_words)
    text = _HashedSequence(text_words)
    tiles = []
    max_length = min(len(item_words), len(text_words))
    while length := _find_longest_match_length(item, text, min_length, max_length):
        tiles += _mark_matches(item, text, length)
        max_length = min(length - 1, int((~item.marked).sum()))
    return tiles


def _find_longest_match_length(
    item: _HashedSequence, text: _HashedSequence, low: int, high: int
) -> int:
    """Return the largest length in ``[low, high]`` at which the sequences share an unmarked window's hash, or 0.

    Binary search on the length stays cheap for repetitive texts, which have too many matches to enumerate.
    """
    best_length, length = 0, high
    while low <= high:
        if search_sorted(np.sort(item.windows(length)[1]), text.windows(length)[1])[
            0
        ].any():
            best_length, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return best_length


def _mark_matches(
    item: _HashedSequence, text: _HashedSequence, length: int
) -> list[Tile]:
    (item_starts, item_hashes), (text_starts, text_hashes) = item.windows(
        length
    ), text.windows(length)
    is_shared, _ = search_sorted(np.sort(item_hashes), text_hashes)
    text_starts_by_hash: dict[int, list[int]] = {}
    for start, window_hash in zip(
        text_starts[is_shared][::-1].tolist(), text_hashes[is_shared][::-1].tolist()
    ):
        text_starts_by_hash.setdefault(window_hash, []).append(start)

    tiles = []
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        candidates = text_starts_by_hash.get(window_hash, [])
        while candidates and not text.is_free(candidates[-1], length):
            candidates.pop()
        if not item.is_free(start, length):
            continue
        window = item.words[start : start + length]
        for text_start in reversed(candidates):
            if text.is_free(text_start, length) and np.array_equal(
                window, text.words[text_start : text_start + length]
            ):
                item.marked[start : start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
