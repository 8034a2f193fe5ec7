"""NumPy helpers for tasks, and packets: stretches of an array that cross a shuffle as one binary value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map 64-bit hashes evenly onto ``range(size)`` by their upper half, which keeps their order."""
    return (((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).view(
        np.int64
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    edges = np.ones(len(columns[0]) + 1, dtype=bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def search_sorted(
    ordered: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """By binary search: whether each value is in the sorted array, and the places of those that are."""
    places = np.searchsorted(ordered, values)
    found = (
        ordered.take(places, mode="clip") == values
        if len(ordered)
        else np.zeros(values.shape, dtype=bool)
    )
    return found, places[found]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One packet for the values between each two consecutive ``bounds``."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack(packets: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all packets, or the bytes of all strings, and the bounds between them."""
    if isinstance(packets, pa.ChunkedArray):
        packets = packets.combine_chunks()
    if not pc.sum(pc.binary_length(packets)).as_py():
        return np.empty(0, dtype), np.zeros(len(packets) + 1, dtype=np.int64)
    packets = packets.cast(pa.large_binary())
    _, offsets, data = packets.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packets) + 1, 8 * packets.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
