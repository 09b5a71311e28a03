"""Greedy string tiling with Karp-Rabin fingerprints (Wise, 1993), on hashed words."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyworks.llm.common.arrays import (
    distinct,
    find,
    segment_ids,
    concat_ranges,
    find_runs,
)
from tallyworks.llm.common.hashing import HashIndex, RollingHash
from tallyworks.llm.common.words import TokenizedTexts, sliding_windows


class Tile(NamedTuple):
    """A run of words shared by an item and a document, with its start position in each."""

    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words, down to ``min_match`` words.

    Tiles never overlap and may appear in a different order in the two sequences. Ties in length
    are broken by the earliest position in the item, then the earliest in the document.
    """
    item_seq = _TilingSequence(item)
    doc_seq = _TilingSequence(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while length := _longest_match_length(item_seq, doc_seq, min_match, max_length):
        doc_starts_by_hash = defaultdict(deque)
        for start, fingerprint in zip(*doc_seq.free_runs(length)):
            doc_starts_by_hash[fingerprint].append(int(start))
        for start, fingerprint in zip(*item_seq.free_runs(length)):
            while doc_starts_by_hash[fingerprint] and item_seq.is_free(start, length):
                doc_start = doc_starts_by_hash[fingerprint].popleft()
                is_match = np.array_equal(
                    item[start : start + length], doc[doc_start : doc_start + length]
                )
                if is_match and doc_seq.is_free(doc_start, length):
                    item_seq.mark(start, length)
                    doc_seq.mark(doc_start, length)
                    tiles.append(Tile(int(start), doc_start, length))
        max_length = length - 1
    return tiles


def _longest_match_length(
    item: _TilingSequence, doc: _TilingSequence, min_length: int, max_length: int
) -> int:
    """Binary search the bounds for the longest unmarked common run. Return its length, or 0."""
    best_length = 0
    max_length = min(max_length, item.longest_free_run())
    while min_length <= max_length:
        length = (min_length + max_length + 1) // 2
        matches, _ = find(np.sort(item.free_runs(length)[1]), doc.free_runs(length)[1])
        if len(matches):
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
    return best_length


class _TilingSequence:
    """A word sequence that tracks the length of the unmarked run starting at each position."""

    def __init__(self, words: np.ndarray) -> None:
        self._rolling = RollingHash(words)
        self._free = np.arange(len(words), 0, -1)

    def longest_free_run(self) -> int:
        return int(self._free.max(initial=0))

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(self._free >= length)
        return starts, self._rolling.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        return self._free[start] >= length

    def mark(self, start: int, length: int) -> None:
        self._free[:start] = np.minimum(self._free[:start], np.arange(start, 0, -1))
        self._free[start : start + length] = 0


class SeedIndex:
    """An index of all ``min_match``-word n-grams (seeds) in test items, to find candidate pairs."""

    def __init__(self, items: TokenizedTexts, min_match: int) -> None:
        self._words = items.hashes()
        self._offsets = items.offsets
        self._min_match = min_match
        starts, _ = sliding_windows(items.offsets, min_match)
        seeds = RollingHash(self._words).of(starts, min_match)
        order = np.argsort(seeds)
        self._starts = starts[order]
        self._first_start, self._start_counts = find_runs(seeds[order])
        self._seeds = HashIndex(seeds[order][self._first_start])

    def matches(
        self, docs: TokenizedTexts, min_coverage: float
    ) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Yield (doc index, item index, coverage, tiles) for pairs that reach ``min_coverage``."""
        words, (starts, counts) = docs.hashes(), sliding_windows(
            docs.offsets, self._min_match
        )
        matched_windows, seeds = self._seeds.find(
            RollingHash(words).of(starts, self._min_match)
        )
        doc_indices = segment_ids(counts)[matched_windows]
        for run_start, run_length in zip(*find_runs(doc_indices)):
            doc_index = int(doc_indices[run_start])
            doc_words = words[docs.offsets[doc_index] : docs.offsets[doc_index + 1]]
            for item_index in self._within_reach(
                distinct(seeds[run_start : run_start + run_length]), min_coverage
            ):
                item_words = self._words[
                    self._offsets[item_index] : self._offsets[item_index + 1]
                ]
                tiles = greedy_tiles(item_words, doc_words, self._min_match)
                coverage = sum(tile.length for tile in tiles) / len(item_words)
                if coverage >= min_coverage:
                    yield doc_index, int(item_index), coverage, tiles

    def _within_reach(self, seeds: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return the items with enough seed coverage, which is an upper bound on tile coverage."""
        starts = np.sort(
            self._starts[
                concat_ranges(self._first_start[seeds], self._start_counts[seeds])
            ]
        )
        covered_words = np.minimum(
            np.diff(starts, append=len(self._words)), self._min_match
        )
        item_indices = np.searchsorted(self._offsets, starts, "right") - 1
        run_starts, _ = find_runs(item_indices)
        candidates = item_indices[run_starts]
        item_lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        return candidates[
            np.add.reduceat(covered_words, run_starts) / item_lengths >= min_coverage
        ]
