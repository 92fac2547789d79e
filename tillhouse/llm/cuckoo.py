"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014): approximate set membership with deletion."""

from __future__ import annotations

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Stores 16-bit fingerprints of 64-bit hashes, each in one of two candidate buckets.

    The false positive rate is about 1 in 10,000. There are no false negatives as long as only previously added hashes
    are removed.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def with_capacity(cls, capacity: int) -> CuckooFilter:
        """Create an empty filter that can hold at least ``capacity`` hashes."""
        return cls(
            np.zeros(
                (
                    1
                    << int(
                        capacity / _MAX_LOAD_FACTOR / _SLOTS_PER_BUCKET
                    ).bit_length(),
                    _SLOTS_PER_BUCKET,
                ),
                "<u2",
            )
        )

    @classmethod
    def from_bytes(cls, data: bytes, buckets: int) -> CuckooFilter:
        """Deserialise a filter from the raw bytes of its ``table`` and its bucket count."""
        return cls(np.frombuffer(data, "<u2").reshape(buckets, -1).copy())

    @property
    def room(self) -> int:
        """The remaining capacity, in hashes, before the filter should be rebuilt with a larger table."""
        return int(len(self.table) * _SLOTS_PER_BUCKET * _MAX_LOAD_FACTOR) - int(
            np.count_nonzero(self.table)
        )

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, buckets = self._split(hashes)
        slots = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert each hash. If both buckets are full, evict existing fingerprints to their alternate buckets."""
        for fingerprint, bucket in zip(
            *(part.tolist() for part in self._split(hashes))
        ):
            for eviction in range(_MAX_EVICTIONS):
                if self._replace(bucket, fingerprint, 0, fingerprint):
                    break
                slot = (fingerprint + eviction) % _SLOTS_PER_BUCKET
                fingerprint, self.table[bucket, slot] = (
                    int(self.table[bucket, slot]),
                    fingerprint,
                )
                bucket = self._other(bucket, fingerprint)
            else:
                # Eviction limit reached: add a slot to every bucket so that the last evicted fingerprint is not lost.
                self.table = np.pad(self.table, [(0, 0), (0, 1)])
                self.table[bucket, -1] = fingerprint

    def remove(self, hashes: np.ndarray) -> None:
        """Remove one occurrence of each hash. Raises ``KeyError`` if a hash is definitely not in the filter."""
        for fingerprint, bucket in zip(
            *(part.tolist() for part in self._split(hashes))
        ):
            if not self._replace(bucket, fingerprint, fingerprint, 0):
                raise KeyError("a hash was removed that had not been added")

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprints and primary bucket indices. Fingerprints are nonzero because 0 marks an empty slot."""
        return (hashes >> 32) % 0xFFFF + 1, hashes % len(self.table)

    def _other(self, buckets, fingerprints):
        return buckets ^ (fingerprints * 0x5BD1E995 >> 8) % len(self.table)

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        for candidate in (bucket, self._other(bucket, fingerprint)):
            if old in (slots := self.table[candidate].tolist()):
                self.table[candidate, slots.index(old)] = new
                return True
        return False
