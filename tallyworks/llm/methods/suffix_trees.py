"""A word-level suffix tree over a corpus, partitioned into one subtree per group of prefixes.

Partitioning follows ERa (Mansour et al., 2011): a prefix shared by too many suffixes is extended
until its subtree fits in memory. Finding repeats of at least ``depth`` words only requires the
tree down to ``depth + 1``, so each suffix is truncated to that many words.

Above ``depth``, edge labels use only 16 bits of the word hash, which halves the shuffle size.
Suffixes that collide at a shallow node diverge again at ``depth``, where the label is the
fingerprint of the whole window. The deep nodes, which identify the repeats, are thus unaffected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from tallyworks.llm.common.arrays import (
    find_consecutive_runs,
    find,
    from_binary,
    segment_ids,
    find_runs,
)
from tallyworks.llm.common.hashing import RollingHash, mix64
from tallyworks.llm.common.words import sliding_windows

# The start location of a suffix. ``version`` distinguishes different texts with the same id.
LOCATION_FIELDS = [("doc_id", "i8"), ("version", "i4"), ("position", "i4")]

# Suffixes that start a maximal repeat's first window (``opens``), last window (``closes``) or both.
REPEAT_BOUNDARY_SCHEMA = (
    "doc_id long, version int, position int, opens boolean, closes boolean"
)


def suffix_dtype(depth: int) -> np.dtype:
    """Return the suffix dtype: location, preceding word (``before``), leading words (``path``)."""
    path_fields = [("shallow", "u2", (depth - 1,)), ("window", "u8"), ("after", "u8")]
    return np.dtype([*LOCATION_FIELDS, ("before", "u8"), ("path", path_fields)])


class PassageSuffixes:
    """The suffixes of at least ``depth`` words, from rows with a location and hashed ``words``."""

    def __init__(self, rows: pa.RecordBatch, depth: int) -> None:
        self._rows, self._depth = rows, depth
        self._words, self._offsets = from_binary(rows["words"], np.uint64)
        self._starts, counts = sliding_windows(self._offsets, depth)
        self._row_numbers, self._rolling = segment_ids(counts), RollingHash(self._words)

    def __len__(self) -> int:
        return len(self._starts)

    def prefixes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Return the fingerprint of the first ``length`` words of each selected suffix."""
        return self._rolling.of(self._starts[indices], length).view(np.int64)

    def places(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``LOCATION_FIELDS`` columns of the selected suffixes."""
        row_indices = self._row_numbers[indices]
        locations = {
            name: self._rows[name].to_numpy()[row_indices]
            for name, _ in LOCATION_FIELDS
        }
        locations["position"] += self._starts[indices] - self._offsets[row_indices]
        return locations

    def suffixes(self, indices: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        """Return the selected suffixes as ``suffix_dtype`` records.

        If an adjacent suffix is missing from the tree, because the passage ends or it is
        ``excluded``, a document-specific terminator is used, so every repeat has both boundaries.
        """
        records = np.empty(len(indices), suffix_dtype(self._depth))
        for name, values in self.places(indices).items():
            records[name] = values
        included = np.ones(len(self), bool)
        included[excluded] = False
        has_previous = np.pad(
            included[1:] & included[:-1] & (np.diff(self._row_numbers) == 0), 1
        )

        starts = self._starts[indices]
        words = np.pad(self._words, (0, 1))
        labels = np.lib.stride_tricks.sliding_window_view(
            words.astype(np.uint16), self._depth
        )
        path = records["path"]
        terminator = mix64(~records["doc_id"])
        path["shallow"] = labels[starts, :-1]
        path["window"] = self._rolling.of(starts, self._depth)
        path["after"] = np.where(
            has_previous[indices + 1], words[starts + self._depth], terminator
        )
        records["before"] = np.where(
            has_previous[indices], words[starts - 1], terminator
        )
        return records

    def run_ends(self, indices: np.ndarray) -> pa.RecordBatch:
        """Return ``REPEAT_BOUNDARY_SCHEMA`` rows for suffixes already known to start a repeat."""
        run_starts, run_lengths = find_consecutive_runs(
            indices, self._row_numbers[indices]
        )
        opens, closes = np.zeros((2, len(indices)), bool)
        opens[run_starts] = closes[run_starts + run_lengths - 1] = True
        return _repeat_ends(self.places(indices), opens, closes)


@dataclass(frozen=True)
class PrefixPlan:
    """The top levels of the tree: the sorted prefixes with too many suffixes, keyed by length."""

    frequent: dict[int, np.ndarray] = field(default_factory=dict)

    def deeper(self, length: int, prefixes: np.ndarray) -> PrefixPlan:
        """Return a copy of the plan with one more level of frequent prefixes."""
        return PrefixPlan(self.frequent | {length: prefixes})

    def route(self, suffixes: PassageSuffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest infrequent prefix, and the indices of those without one."""
        prefixes = np.zeros(len(suffixes), np.int64)
        unassigned = np.arange(len(suffixes))
        for length, frequent in self.frequent.items():
            prefixes[unassigned] = suffixes.prefixes(unassigned, length)
            unassigned = unassigned[find(frequent, prefixes[unassigned])[0]]
        return prefixes, unassigned


class Subtree:
    """The subtree containing the given suffixes.

    It is stored as its sorted ``leaves``, plus the depth of the internal node at which each leaf
    diverges from the previous one. A node is a run of leaves between shallower branches.
    """

    def __init__(self, suffixes: np.ndarray) -> None:
        paths = np.ascontiguousarray(suffixes["path"])
        self.leaves = np.take(suffixes, np.argsort(paths.view(f"S{paths.itemsize}")))
        levels = (self.leaves["path"][name] for name in paths.dtype.names)
        differs = np.column_stack([labels[1:] != labels[:-1] for labels in levels])
        depths = np.where(differs.any(axis=1), differs.argmax(axis=1), differs.shape[1])
        self.branch_depths = np.concatenate([[0], depths])

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at ``depth`` or deeper."""
        return np.cumsum(self.branch_depths < depth)

    def repeat_ends(self, depth: int) -> pa.RecordBatch:
        """Find the boundaries of maximal repeats of ``depth`` or more words from earlier documents.

        A leaf starts a repeat if its node at ``depth`` has a leaf from an earlier document. The
        repeat is right-maximal if all such leaves diverge at exactly that depth, and left-maximal
        if they are all preceded by a different word. Leaves inside a repeat are not reported.
        """
        nodes = self.nodes_at(depth)
        doc_ids = self.leaves["doc_id"]
        is_repeat = _has_smaller_doc_id(doc_ids, nodes)
        extends_right = _has_smaller_doc_id(doc_ids, self.nodes_at(depth + 1))

        previous_words = self.leaves["before"]
        extends_left = np.empty_like(is_repeat)
        order = np.lexsort([previous_words, nodes])
        extends_left[order] = _has_smaller_doc_id(
            doc_ids[order], nodes, previous_words[order]
        )
        locations = {name: self.leaves[name] for name, _ in LOCATION_FIELDS}
        return _repeat_ends(
            locations, is_repeat & ~extends_left, is_repeat & ~extends_right
        )


def _has_smaller_doc_id(doc_ids: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return a mask of the leaves whose run of equal ``keys`` contains a smaller document id."""
    run_starts, run_lengths = find_runs(*keys)
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), run_lengths)


def _repeat_ends(
    locations: dict[str, np.ndarray], opens: np.ndarray, closes: np.ndarray
) -> pa.RecordBatch:
    columns = locations | {"opens": opens, "closes": closes}
    boundaries = np.flatnonzero(opens | closes)
    return pa.record_batch(
        {name: values[boundaries] for name, values in columns.items()}
    )
