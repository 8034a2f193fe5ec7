"""Bloom filters over 64-bit keys: a membership filter, and a log-frequency filter for approximate counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import mix64, hash_to_range

MAX_PREFILTER_BYTES = 32 << 20

Prefilter = Callable[[np.ndarray], np.ndarray]

_NUM_HASHES = 5
_PREFILTER_BYTES_PER_KEY = 16
_MAX_LEVEL = 62


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: all bits of a key lie in one 64-bit cell, so a probe is one memory access."""

    cells: np.ndarray

    def add(self, keys: np.ndarray) -> None:
        np.bitwise_or.at(self.cells, *_get_cells_and_masks(keys, len(self.cells)))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        cell_indices, masks = _get_cells_and_masks(keys, len(self.cells))
        return self.cells.take(cell_indices) & masks == masks


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Approximate counts (Talbot and Osborne, "Randomised language modelling for statistical MT", 2007).

    A key with count ``c`` is inserted once for each level from 1 to ``1 + floor(log2(c))``. A lookup probes
    successive levels until the first miss. The level may be overestimated, but never underestimated.
    """

    entries: BloomFilter

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
    ) -> LogFrequencyFilter:
        levels = np.frexp(counts)[1]
        bloom_filter = BloomFilter(
            np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, dtype=np.uint64)
        )
        for level in range(1, levels.max(initial=0) + 1):
            bloom_filter.add(keys[levels >= level] + np.uint64(level))
        return cls(bloom_filter)

    @classmethod
    def from_bytes(cls, data: bytes) -> LogFrequencyFilter:
        return cls(BloomFilter(np.frombuffer(data, np.uint64)))

    def to_bytes(self) -> bytes:
        return self.entries.cells.tobytes()

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the geometric mean of its level's lowest and highest count, or 0 if absent."""
        counts = np.zeros(len(keys))
        active_indices = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            active_indices = active_indices[
                self.entries.contains(keys[active_indices] + np.uint64(level))
            ]
            if not len(active_indices):
                break
            counts[active_indices] = (2 ** (level - 1) * (2**level - 1)) ** 0.5
        return counts


def broadcast_prefilter(keys: DataFrame) -> Prefilter:
    """Build and broadcast a Bloom filter over a column of longs, so a scan can drop non-matching rows before a join.

    Its size is capped at ``MAX_PREFILTER_BYTES``. Beyond that, extra keys only let more false positives reach the join.
    """
    num_cells = (
        min(keys.count() * _PREFILTER_BYTES_PER_KEY, MAX_PREFILTER_BYTES) // 8 or 1
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_indices, masks = _get_cells_and_masks(
                batch[0].to_numpy().view(np.uint64), num_cells
            )
            yield pa.record_batch({"cell": cell_indices, "bits": masks.view(np.int64)})

    cell_masks = (
        keys.mapInArrow(hash_batches, "cell long, bits long")
        .groupBy("cell")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, dtype=np.uint64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy().view(np.uint64)
    broadcast_cells = keys.sparkSession.sparkContext.broadcast(cells)
    return lambda probe_keys: BloomFilter(broadcast_cells.value).contains(
        probe_keys.view(np.uint64)
    )


def _get_cells_and_masks(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys)
    masks = np.zeros(len(keys), dtype=np.uint64)
    for i in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return hash_to_range(hashes, size), masks
