"""Vectorized 64-bit hashing that is deterministic across machines and runs."""

from __future__ import annotations

import numpy as np

from tallyworks.llm.common.arrays import find

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer. Each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


class RollingHash:
    """Karp-Rabin rolling hash that fingerprints any span of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._unshift = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the position-independent fingerprint of each span."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )


class HashIndex:
    """Index of sorted hashes, with a Bloom-style prefilter that rejects most misses in one lookup."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._flags = np.zeros(16 << len(keys).bit_length(), bool)
        self._flags[self._slots(keys)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of values found in ``keys`` and each first match's position."""
        candidate_indices = np.flatnonzero(self._flags[self._slots(values)])
        matched_indices, positions = find(self.keys, values[candidate_indices])
        return candidate_indices[matched_indices], positions

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & (len(self._flags) - 1)
