"""Prune word windows that cannot be duplicates using winnowing (Schleimer et al., 2003).

A window's anchor is the minimum fingerprint of its n-grams, where n is half the window length.
Identical windows have the same anchor, so a window with a unique anchor is also unique. Adjacent
windows usually share an anchor, so one small record covers several words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyworks.llm.common.arrays import (
    range_mask,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    to_binary,
)
from tallyworks.llm.common.exchange import pack_records
from tallyworks.llm.common.hashing import RollingHash, mix64
from tallyworks.llm.common.words import TokenizedTexts, sliding_windows
from tallyworks.llm.methods.suffix_trees import LOCATION_FIELDS

# ``windows`` counts the consecutive windows with this anchor, starting at the record's location.
# ``shared`` marks anchors known to occur more than once.
ANCHOR_DTYPE = np.dtype(
    [("anchor", "u8"), *LOCATION_FIELDS, ("windows", "i4"), ("shared", "?")]
)

SHARED_WINDOWS_SCHEMA = "doc_id long, version int, position int, windows int"
PASSAGE_SCHEMA = "doc_id long, version int, position int, words binary"


def anchor_density(window_size: int) -> float:
    """Return the expected number of anchors per word."""
    return 2 / (window_size - _anchor_length(window_size) + 2)


def compute_anchors(batch: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Compute ``ANCHOR_DTYPE`` records from a batch with ``doc_id``, ``version`` and ``text``."""
    words = TokenizedTexts.exact(batch["text"])
    anchor_length = _anchor_length(window_size)
    starts, counts = sliding_windows(words.offsets, window_size)
    ngram_starts = np.arange(max(len(words.starts) - anchor_length + 1, 0))
    min_hashes = RollingHash(words.hashes()).of(ngram_starts, anchor_length)
    for _ in range(window_size - anchor_length):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])

    row_idx = segment_ids(counts)
    min_hashes = min_hashes[starts]
    run_starts, run_lengths = find_runs(min_hashes, row_idx)
    records = np.zeros(len(run_starts), ANCHOR_DTYPE)
    records["anchor"], records["windows"] = min_hashes[run_starts], run_lengths
    for name, values in _build_location_fields(
        batch, words, row_idx[run_starts], starts[run_starts]
    ).items():
        records[name] = values
    return records


def partition_anchors(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition and pack records so that duplicate anchors can be detected per bucket.

    Local duplicates are marked first, so only one record per anchor is partitioned by anchor. The
    rest are spread by location to avoid skew when, say, a third of the corpus shares a passage.
    """
    records, run_starts = _mark_shared(records)
    partition_keys = mix64(
        mix64(records["doc_id"]) + records["position"].astype(np.uint64)
    )
    partition_keys[run_starts] = mix64(records["anchor"][run_starts])
    return pack_records(records, partition_keys % np.uint64(num_buckets))


def shared_windows(records: np.ndarray) -> pa.RecordBatch:
    """Return a bucket's windows with a duplicated anchor, as ``SHARED_WINDOWS_SCHEMA`` rows."""
    records, _ = _mark_shared(records)
    shared = records[records["shared"]]
    return pa.record_batch(
        {name: shared[name].copy() for name in (*dict(LOCATION_FIELDS), "windows")}
    )


def extract_passages(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return one ``PASSAGE_SCHEMA`` row per contiguous span of ``shared`` windows in each text."""
    words = TokenizedTexts.exact(batch["text"])
    shared = batch["shared"]
    text_offsets = np.repeat(words.offsets[:-1], shared.value_lengths().to_numpy())
    span_starts, span_ends = (
        text_offsets + field.to_numpy() for field in shared.flatten().flatten()
    )
    row_idx, starts, counts = words.runs_of(
        range_mask(len(words.starts), span_starts, span_ends)
    )
    sizes = counts + window_size - 1
    packed_hashes = to_binary(
        words.hashes()[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
    )
    return pa.record_batch(
        _build_location_fields(batch, words, row_idx, starts) | {"words": packed_hashes}
    )


def _anchor_length(window_size: int) -> int:
    return max(window_size // 2, 1)


def _mark_shared(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by anchor with duplicates marked, and each anchor's first index."""
    records = np.take(records, np.argsort(records["anchor"].copy()))
    run_starts, run_lengths = find_runs(records["anchor"])
    records["shared"] |= np.repeat(run_lengths > 1, run_lengths)
    return records, run_starts


def _build_location_fields(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    row_idx: np.ndarray,
    starts: np.ndarray,
) -> dict[str, np.ndarray]:
    id_columns = {
        name: batch[name].to_numpy()[row_idx] for name in ("doc_id", "version")
    }
    return id_columns | {"position": (starts - words.offsets[row_idx]).astype(np.int32)}
