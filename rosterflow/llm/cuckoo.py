"""A cuckoo filter (Fan et al., 2014): an approximate set of 64-bit hashes with two-byte entries and deletion support."""

import random
from array import array
from collections.abc import Sequence

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Membership filter with no false negatives and about 1 in 10,000 false positives. Only members may be removed."""

    def __init__(self, slots: bytes):
        self._slots = array("H", slots)
        self._mask = len(self._slots) // _SLOTS_PER_BUCKET - 1

    @classmethod
    def of(cls, hashes: Sequence[int]) -> "CuckooFilter":
        """Build a filter from distinct hashes, with a load factor of at most 2/3."""
        num_buckets = 1 << (3 * len(hashes) // (2 * _SLOTS_PER_BUCKET)).bit_length()
        while not all(
            map(
                (cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))).add,
                hashes,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, value: int) -> bool:
        fingerprint, bucket = self._place(value)
        return fingerprint in self._marks(bucket) or fingerprint in self._marks(
            self._other(bucket, fingerprint)
        )

    def add(self, value: int) -> bool:
        """Add a hash. If this returns False, the filter has overflowed and lost a member, and must be rebuilt."""
        fingerprint, bucket = self._place(value)
        if self._swap(bucket, 0, fingerprint) or self._swap(
            self._other(bucket, fingerprint), 0, fingerprint
        ):
            return True
        rng = random.Random(value)
        for _ in range(_MAX_EVICTIONS):
            slot = bucket * _SLOTS_PER_BUCKET + rng.randrange(_SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._swap(bucket, 0, fingerprint):
                return True
        return False

    def remove(self, value: int) -> bool:
        """Remove a member and return whether it was found."""
        fingerprint, bucket = self._place(value)
        return self._swap(bucket, fingerprint, 0) or self._swap(
            self._other(bucket, fingerprint), fingerprint, 0
        )

    def _place(self, value: int) -> tuple[int, int]:
        """Return a hash's fingerprint and primary bucket. The fingerprint is never 0, which denotes an empty slot."""
        return (value >> 32) % 0xFFFF + 1, value & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) & self._mask

    def _marks(self, bucket: int) -> array:
        return self._slots[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ]

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        if found := old in (fingerprints := self._marks(bucket)):
            self._slots[bucket * _SLOTS_PER_BUCKET + fingerprints.index(old)] = new
        return found
