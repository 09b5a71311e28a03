"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm.common.arrays import (
    find,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    to_binary,
)
from tallyworks.llm.common.hashing import RollingHash, mix64
from tallyworks.llm.common.words import TokenizedTexts

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"

# The probability that signature screening rejects a pair exactly at the similarity threshold.
_SCREENING_FALSE_NEGATIVE_RATE = Fraction(1, 10**8)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their shingle sets reaches ``threshold``.
    The probability that such a pair shares none of its ``bands`` buckets is at most
    ``(1 - threshold ** rows) ** bands``, which is 3e-8 by default. A signature keeps ``bits`` bits
    of each MinHash value: 80 bytes by default, compared with 1,280 for the full values.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 64
    rows: int = 5
    bits: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows, self.bits) < 1
            or self.bits > 32
        ):
            raise ValueError(
                "shingle_words, bands and rows must be at least 1, and bits 1 to 32"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def permutations(self) -> int:
        """The number of MinHash values per set."""
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets."""
        words = TokenizedTexts.exact(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - lengths + (lengths > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = (
            RollingHash(words.hashes())
            .of(starts, np.repeat(lengths, counts))
            .view(np.int64)
        )
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        unique_idx, _ = find_runs(shingles, segment_ids(counts))
        return shingles[unique_idx], np.searchsorted(
            unique_idx, counts_to_offsets(counts)
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as an Arrow array with one list per text."""
        shingles, offsets = self.shingle_sets(texts)
        return pa.ListArray.from_arrays(offsets, shingles)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SKETCH_SCHEMA`` struct per text. Equal sets have the same 128-bit ``digest``."""
        shingles, offsets = self.shingle_sets(texts)
        min_hashes = self._minima(shingles, offsets)
        row_offsets = np.arange(len(offsets))
        signatures = self._signatures(min_hashes)
        buckets = mix64(min_hashes.reshape(-1, self.rows).sum(axis=1)).view(np.int64)
        fields = {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "signature": to_binary(
                signatures.ravel(), row_offsets * signatures[0].size
            ),
            "buckets": pa.ListArray.from_arrays(row_offsets * self.bands, buckets),
        }
        return pa.record_batch(fields).to_struct_array()

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of signature rows using a popcount."""
        bit_planes = (left ^ right).reshape(
            len(left), self.bits, left.shape[1] // self.bits
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.permutations - mismatches)

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimate that warrants an exact comparison, from the binomial distribution."""
        p_match = self._exact_threshold + (1 - self._exact_threshold) / 2**self.bits
        num_perm, cdf = self.permutations, Fraction(0)
        for matches in range(num_perm):
            cdf += (
                math.comb(num_perm, matches)
                * p_match**matches
                * (1 - p_match) ** (num_perm - matches)
            )
            if cdf > _SCREENING_FALSE_NEGATIVE_RATE:
                return self._corrected(matches)
        return self._corrected(num_perm)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two full shingle sets reach the Jaccard threshold, using exact arithmetic."""
        intersection_size = len(find(left, right)[0])
        numerator, denominator = self._exact_threshold.as_integer_ratio()
        return denominator * intersection_size >= numerator * (
            len(left) + len(right) - intersection_size
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    def _corrected(self, matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for random low-bit collisions."""
        p_collision = 2.0**-self.bits
        return (matches / self.permutations - p_collision) / (1 - p_collision)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a row of MinHash values per set, permuting with odd multipliers modulo 2 ** 32."""
        values = shingles.astype(np.uint32) | 1
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        seeds = mix64(np.arange(self.permutations))
        min_hashes = np.zeros((self.permutations, len(offsets) - 1), np.uint32)
        starts = offsets[nonempty_idx]
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[nonempty_idx] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        # A product's low bits depend only on its operands' low bits, so mix the values again.
        return mix64(np.ascontiguousarray(min_hashes.T) + seeds)

    def _signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's MinHash values into bit planes of 64-bit words."""
        padded = np.pad(min_hashes, [(0, 0), (0, -self.permutations % 64)])
        bit_planes = np.stack(
            [padded >> bit & 1 == 1 for bit in range(self.bits)], axis=1
        )
        return np.packbits(bit_planes, axis=2).view(np.uint64)
