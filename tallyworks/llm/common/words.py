"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.common.arrays import (
    find_consecutive_runs,
    from_binary,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_binary,
)
from tallyworks.llm.common.hashing import GOLDEN_GAMMA, mix64

_SPACE = ord(" ")

# Words are hashed in 8-byte lanes. Mask n keeps the first n bytes of a lane.
_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)

_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())
_ASCII_NON_ALNUM_TO_SPACES = bytes.maketrans(
    _ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM)
)
_UNICODE_NON_ALNUM_PATTERN = r"[^\pL\pN\pM\x00-\x7F]"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with each word stored as a UTF-8 byte range.

    Text ``i`` contains words ``offsets[i]:offsets[i + 1]``. A null text has no words.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def exact(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace without normalizing the words."""
        return cls._split(texts, None)

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Split into lowercase alphanumeric words, treating punctuation as a separator."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_NON_ALNUM_PATTERN, " "
        )
        return cls._split(normalized, _ASCII_NON_ALNUM_TO_SPACES)

    @classmethod
    def _split(cls, texts: pa.Array, translation: bytes | None) -> TokenizedTexts:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        content, byte_offsets = from_binary(padded, np.uint8)
        data = np.frombuffer(
            content.tobytes().translate(translation) + b" " * _LANE_BYTES, np.uint8
        )
        in_word = (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        hashes = mix64(
            self._pieces(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )

        long_words = np.flatnonzero(lengths > _LANE_BYTES)
        extra_lanes = (lengths[long_words] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_words, extra_lanes)
        lane_offsets = concat_ranges(1, extra_lanes) * _LANE_BYTES
        lanes = self._pieces(
            self.starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets
        )
        lane_hashes = mix64(mix64(lanes) + lane_offsets.view(np.uint64))
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(lane_hashes, counts_to_offsets(extra_lanes)[:-1])
        )
        return hashes

    def _pieces(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return strided_view[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]

    def runs_of(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each per-text run in ``mask``."""
        word_idx = np.flatnonzero(mask)
        text_idx = segment_ids(self.counts)[word_idx]
        run_starts, run_lengths = find_consecutive_runs(word_idx, text_idx)
        return text_idx[run_starts], word_idx[run_starts], run_lengths

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``mask`` with single spaces."""
        text_offsets = counts_to_offsets(segment_sums(mask, self.offsets))
        has_separator = np.ones(text_offsets[-1], bool)
        has_separator[text_offsets[text_offsets > 0] - 1] = False
        sizes = self.lengths[mask] + has_separator
        content = self.data[concat_ranges(self.starts[mask], sizes)]
        byte_offsets = counts_to_offsets(sizes)
        content[byte_offsets[1:][has_separator] - 1] = _SPACE
        return to_binary(content, byte_offsets[text_offsets]).view(pa.string())


def sliding_windows(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each ``size``-word window within a text, and the window count per text."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts
