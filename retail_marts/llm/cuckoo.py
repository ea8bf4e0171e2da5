"""A counting cuckoo filter over 64-bit digests (Fan et al., "Cuckoo filter: practically better than Bloom", 2014).

Each digest's 16-bit fingerprint is stored in one of two four-slot buckets. Fingerprint-only lookups have
no false negatives and a false positive rate of about 1 in 10,000. The full digest and its count are stored
alongside each fingerprint to confirm matches, make deletion safe, and allow a full table to be rehashed
at twice the capacity.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterable

import numpy as np

SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 16
MAX_EVICTIONS = 100


class CuckooFilter:
    """A filter backed by three parallel arrays indexed by slot. Fingerprint 0 marks a free slot."""

    def __init__(
        self,
        fingerprints: bytes = b"",
        digests: Iterable[int] = (),
        copies: Iterable[int] = (),
    ):
        self.fingerprints = array("H", fingerprints)
        self.digests = array("q", digests)
        self.copies = array("q", copies)
        self._chance = random.Random(0)
        if not self.fingerprints:
            self._rebuild(INITIAL_BUCKETS * SLOTS_PER_BUCKET)

    def count(self, digest: int) -> int:
        slot = self._find(digest)
        return 0 if slot is None else self.copies[slot]

    def change(self, digest: int, copies: int) -> None:
        """Add `copies` (negative to delete) to a digest's count, freeing its slot if the count drops to zero or below."""
        slot = self._find(digest)
        if slot is None:
            if copies > 0:
                self._place(digest, copies)
        elif self.copies[slot] + copies > 0:
            self.copies[slot] += copies
        else:
            self.fingerprints[slot] = self.digests[slot] = self.copies[slot] = 0

    def _slots(self, digest: int) -> tuple[int, list[int]]:
        fingerprint, primary, alternate = _fingerprint_and_buckets(
            digest, len(self.fingerprints) // SLOTS_PER_BUCKET
        )
        return fingerprint, [
            *range(primary * SLOTS_PER_BUCKET, (primary + 1) * SLOTS_PER_BUCKET),
            *range(alternate * SLOTS_PER_BUCKET, (alternate + 1) * SLOTS_PER_BUCKET),
        ]

    def _find(self, digest: int) -> int | None:
        fingerprint, slots = self._slots(digest)
        matching_slots = (
            slot for slot in slots if self.fingerprints[slot] == fingerprint
        )
        return next(
            (slot for slot in matching_slots if self.digests[slot] == digest), None
        )

    def _place(self, digest: int, copies: int) -> None:
        for _ in range(MAX_EVICTIONS):
            fingerprint, slots = self._slots(digest)
            free_slots = [slot for slot in slots if not self.fingerprints[slot]]
            slot = free_slots[0] if free_slots else self._chance.choice(slots)
            self.fingerprints[slot] = fingerprint
            self.digests[slot], digest = digest, self.digests[slot]
            self.copies[slot], copies = copies, self.copies[slot]
            if free_slots:
                return
        self._rebuild(2 * len(self.fingerprints))
        self._place(digest, copies)

    def _rebuild(self, n_slots: int) -> None:
        old_entries = zip(self.digests, self.copies, strict=True)
        self.fingerprints, self.digests, self.copies = (
            array(typecode, [0]) * n_slots for typecode in "Hqq"
        )
        for digest, copies in old_entries:
            if copies:
                self._place(digest, copies)


def may_contain(fingerprints: bytes, digests: np.ndarray) -> np.ndarray:
    """Test an array of digests for membership using only a filter's fingerprints. False means definitely absent."""
    buckets = np.frombuffer(fingerprints, np.uint16).reshape(-1, SLOTS_PER_BUCKET)
    fingerprint, primary, alternate = _fingerprint_and_buckets(digests, len(buckets))
    return (
        np.hstack([buckets[primary], buckets[alternate]]) == fingerprint[:, None]
    ).any(axis=1)


def _fingerprint_and_buckets(digest, n_buckets: int):
    """Return the fingerprint and both bucket indices of a digest or digest array. `n_buckets` must be a power of two."""
    fingerprint = (digest >> 40) % 0xFFFF + 1
    primary = digest & (n_buckets - 1)
    return (
        fingerprint,
        primary,
        primary ^ ((fingerprint * 0x5BD1E995 >> 8) & (n_buckets - 1)),
    )
