"""A cuckoo filter for digest membership tests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

import random
from collections.abc import Sequence

import numpy as np

_SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Stores four 16-bit fingerprints per bucket. A digest has two candidate buckets, each computable from the other.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Digests must
    be at least ten uniformly random bytes.
    """

    def __init__(self, table: bytes):
        self._tags = np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        self._mask = len(self._tags) - 1

    @classmethod
    def holding(
        cls, digests: Sequence[bytes] = (), capacity: int = 0
    ) -> "CuckooFilter":
        """Build a filter from distinct digests, sized for at most 50% load at ``max(capacity, len(digests))`` items."""
        num_buckets = (
            1 << (2 * max(capacity, len(digests)) // _SLOTS_PER_BUCKET).bit_length()
        )
        while True:
            cuckoo_filter = cls(
                np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2").tobytes()
            )
            if all(map(cuckoo_filter.insert, digests)):
                return cuckoo_filter
            num_buckets *= 2

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format the constructor accepts."""
        return self._tags.tobytes()

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) & self._mask

    def _places(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        fingerprint = int.from_bytes(digest[8:10]) or 1
        bucket = int.from_bytes(digest[:8]) & self._mask
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._tags[bucket].tolist()
        if old in fingerprints:
            self._tags[bucket, fingerprints.index(old)] = new
        return old in fingerprints

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._places(digest)
        return any(fingerprint in self._tags[bucket].tolist() for bucket in buckets)

    def insert(self, digest: bytes) -> bool:
        """Insert a digest, relocating existing fingerprints as needed.

        Return False on overflow, in which case a fingerprint has been lost and the filter must be rebuilt.
        """
        fingerprint, (bucket, alt_bucket) = self._places(digest)
        if self._replace(bucket, _EMPTY_SLOT, fingerprint) or self._replace(
            alt_bucket, _EMPTY_SLOT, fingerprint
        ):
            return True
        rng = random.Random(digest)
        for _ in range(_MAX_EVICTIONS):
            slot = rng.randrange(_SLOTS_PER_BUCKET)
            fingerprint, self._tags[bucket, slot] = (
                int(self._tags[bucket, slot]),
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Remove a previously inserted digest. Deleting any other digest may remove a colliding fingerprint."""
        fingerprint, buckets = self._places(digest)
        if not any(
            self._replace(bucket, fingerprint, _EMPTY_SLOT) for bucket in buckets
        ):
            raise KeyError(digest.hex())
