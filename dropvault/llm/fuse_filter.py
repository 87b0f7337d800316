"""A static membership filter for 64-bit keys, using about 18 bits per key with a false positive rate of 1 in 65,536.

Implements the three-wise filter of Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters" (2022).
Each key hashes to one slot in each of three consecutive segments, and the slot values XOR to the key's fingerprint.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from dropvault.llm.words import splitmix64

FINGERPRINT_DTYPE = np.dtype("<u2")


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    fingerprints: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = np.unique(keys.view(np.uint64))
        size = max(len(keys), 2)
        # Segment length and load factor follow the paper.
        segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(10**6, size))
        n_slots = max(math.ceil(capacity / segment_length), 3) * segment_length
        candidates = (
            cls(seed, segment_length, np.zeros(n_slots, FINGERPRINT_DTYPE))
            for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are rare, and there are no false negatives."""
        slots, expected = self._placed(keys.view(np.uint64))
        return np.bitwise_xor.reduce(self.fingerprints[slots]) == expected

    def _placed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' slot indices, with shape ``(3, len(keys))``, and their fingerprints."""
        hashes = splitmix64(keys, self.seed)
        first_segment = splitmix64(hashes) % np.uint64(
            len(self.fingerprints) // self.segment_length - 2
        )
        slots = [
            (first_segment + n) * self.segment_length
            + (hashes >> 18 * n) % self.segment_length
            for n in range(3)
        ]
        return np.array(slots, np.int64), splitmix64(hashes, 1).astype(
            FINGERPRINT_DTYPE
        )

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign those slots in reverse. Return True on success."""
        slots, expected = self._placed(keys)
        key_counts, key_index_sums = np.zeros((2, len(self.fingerprints)), np.int64)
        np.add.at(key_counts, slots.ravel(), 1)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
            singletons = affected_slots[key_counts[affected_slots] == 1]
        for peeled, targets in reversed(rounds):
            self.fingerprints[targets] = expected[peeled] ^ np.bitwise_xor.reduce(
                self.fingerprints[slots[:, peeled]]
            )
        return not key_counts.any()
