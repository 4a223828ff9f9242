"""A cuckoo filter of 64-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from array import array
from collections.abc import Collection
from typing import Self

_BUCKET_SLOTS = 4
_MIN_BUCKETS = 16
_MAX_EVICTIONS = 200
_EMPTY_SLOT = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two candidate buckets of four slots.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, data: bytes = bytes(2 * _BUCKET_SLOTS * _MIN_BUCKETS)) -> None:
        self._slots = array("H", data)
        self._mask = len(self._slots) // _BUCKET_SLOTS - 1

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: int) -> bool:
        fingerprint, buckets = self._places(digest)
        return any(fingerprint in self._bucket(bucket) for bucket in buckets)

    def insert(self, digest: int) -> bool:
        """Insert a digest, evicting other fingerprints to their alternate buckets as needed.

        Returns False on overflow. A fingerprint is then lost, so rebuild the filter with `resized`.
        """
        fingerprint, buckets = self._places(digest)
        if any(self._replace(bucket, _EMPTY_SLOT, fingerprint) for bucket in buckets):
            return True
        bucket = buckets[0]
        for eviction in range(_MAX_EVICTIONS):
            slot = bucket * _BUCKET_SLOTS + (fingerprint + eviction) % _BUCKET_SLOTS
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                return True
        return False

    def delete(self, digest: int) -> None:
        """Delete a digest known to be present. Deleting an absent one may remove a colliding entry."""
        fingerprint, buckets = self._places(digest)
        if not any(
            self._replace(bucket, fingerprint, _EMPTY_SLOT) for bucket in buckets
        ):
            raise KeyError(digest)

    def resized(self, digests: Collection[int]) -> Self:
        """Build a new filter from `digests`, doubling the capacity until they all fit.

        The full digests are required because fingerprints are too short to rehash.
        """
        n_bytes = len(bytes(self))
        while True:
            n_bytes *= 2
            new_filter = type(self)(bytes(n_bytes))
            if len(new_filter._slots) >= len(digests) and all(
                map(new_filter.insert, digests)
            ):
                return new_filter

    def _places(self, digest: int) -> tuple[int, tuple[int, int]]:
        fingerprint = digest >> 48 & 0xFFFF or 1
        bucket = digest & self._mask
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32 | 1)) & self._mask

    def _bucket(self, bucket: int) -> array:
        return self._slots[bucket * _BUCKET_SLOTS : (bucket + 1) * _BUCKET_SLOTS]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._bucket(bucket)
        if old in fingerprints:
            self._slots[bucket * _BUCKET_SLOTS + fingerprints.index(old)] = new
        return old in fingerprints
