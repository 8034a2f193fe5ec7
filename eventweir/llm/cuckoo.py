"""A cuckoo filter over 64-bit hashes (Fan et al., "Cuckoo filter: practically better than Bloom", 2014)."""

from __future__ import annotations

import random
from dataclasses import dataclass, field

import numpy as np

SLOTS = 4
MAX_BUCKETS = 1 << 18

_MAX_KICKS = 200
_EMPTY_SLOT = 0


@dataclass
class CuckooFilter:
    """A membership filter that supports deletion by storing each key's 16-bit fingerprint in one of two buckets.

    Fingerprints that cannot be placed overflow into the ``stash``, so there are no false negatives. Only the low
    34 bits of a key are used, leaving the high bits free for sharding across filters.
    """

    table: np.ndarray
    stash: list[int] = field(default_factory=list)

    @classmethod
    def empty(cls, n_buckets: int) -> CuckooFilter:
        if not 0 < n_buckets <= MAX_BUCKETS or n_buckets.bit_count() != 1:
            raise ValueError(
                f"the number of buckets must be a power of two up to {MAX_BUCKETS}"
            )
        return cls(np.zeros((n_buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes | bytearray) -> CuckooFilter:
        """Deserialize a filter without copying ``data``. The filter is writable only if ``data`` is a ``bytearray``."""
        buffer = np.frombuffer(data, np.int64)
        table, stash = np.split(buffer[1:], [buffer[0]])
        return cls(table.view(np.uint16).reshape(-1, SLOTS), stash.tolist())

    def to_bytes(self) -> bytes:
        return (
            np.int64(len(self.table)).tobytes()
            + self.table.tobytes()
            + np.array(self.stash, np.int64).tobytes()
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask for ``keys``, with a false positive rate of at most 1 in 8,000."""
        fingerprints, primary, alt = self._locate(keys)
        found = (
            (self.table[primary] == fingerprints[:, None])
            | (self.table[alt] == fingerprints[:, None])
        ).any(axis=1)
        return found | np.isin(
            _encode_stash_entry(fingerprints, primary, alt), self.stash
        )

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys, which must not already be in the filter."""
        rng = random.Random(0)
        for fingerprint, bucket, alt in zip(
            *(column.tolist() for column in self._locate(keys))
        ):
            for _ in range(_MAX_KICKS):
                if self._replace(bucket, _EMPTY_SLOT, fingerprint) or self._replace(
                    alt, _EMPTY_SLOT, fingerprint
                ):
                    break
                evicted = int(self.table[alt, rng.randrange(SLOTS)])
                self._replace(alt, evicted, fingerprint)
                fingerprint = evicted
                bucket = alt
                alt = self._other_bucket(alt, evicted)
            else:
                self.stash.append(int(_encode_stash_entry(fingerprint, bucket, alt)))

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key may remove the fingerprint of a colliding key."""
        for fingerprint, bucket, alt in zip(
            *(column.tolist() for column in self._locate(keys))
        ):
            if not (
                self._replace(bucket, fingerprint, _EMPTY_SLOT)
                or self._replace(alt, fingerprint, _EMPTY_SLOT)
            ):
                self.stash.remove(int(_encode_stash_entry(fingerprint, bucket, alt)))

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.int64)
        fingerprints = np.maximum(keys & 0xFFFF, 1)
        buckets = (keys >> 16) & (len(self.table) - 1)
        return fingerprints, buckets, self._other_bucket(buckets, fingerprints)

    def _other_bucket(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & (len(self.table) - 1)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.table[bucket].tolist()
        if old in slots:
            self.table[bucket, slots.index(old)] = new
        return old in slots


def _encode_stash_entry(fingerprint, bucket, alt):
    return np.minimum(bucket, alt) << 16 | fingerprint
