"""Encode texts as token IDs using the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyworks.llm.common.arrays import from_binary, counts_to_offsets, to_binary

# Each worker caches token IDs for this many words (about 10 MB). The cache keeps the most frequent
# words, and their counts decay exponentially with each batch.
_REMEMBERED_WORDS = 170_000
_LONGEST_REMEMBERED_WORD = 40
_FADING = 0.97

# The library's per-text overhead is as high as encoding a word, so words are batched into lines.
_WORDS_PER_LINE = 32

_PROBE = " One two's\tthree,\r\n\n4.5  \x0b(é) ́six\x0c"


@dataclass(frozen=True)
class Encoder:
    """Encodes texts using a tokenizer's JSON ``definition`` and an end-of-document token ID.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently.
    Workers then cache the IDs of frequent words, which gives the same result several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, end_id: int, by_word: bool = False
    ) -> Encoder:
        """Load a definition. It is serialized with the tasks, so executors do not need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        encoded_text, *encoded_words = _load_tokenizer(definition).encode(
            [_PROBE, *_PROBE.split()]
        )
        if by_word and encoded_text != b"".join(encoded_words):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot work word by word"
            )
        return cls(definition, end_id, by_word)

    @property
    def id_type(self) -> str:
        """The narrowest NumPy dtype that fits every token ID."""
        max_id = max(
            self.end_id,
            *_load_tokenizer(self.definition).tokenizer.get_vocab().values(),
        )
        return "uint16" if max_id < 2**16 else "uint32"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token counts and the flattened IDs, untruncated and including ``end_id``."""
        tokenizer = _load_tokenizer(self.definition)
        if self.by_word:
            words = pc.ascii_split_whitespace(texts)
            ids, word_offsets = from_binary(
                tokenizer.encode_words(words.flatten()), np.uint32
            )
            offsets = word_offsets[words.offsets.to_numpy()]
        else:
            packed_ids = pa.array(
                tokenizer.encode(_to_python_list(texts)), pa.large_binary()
            )
            ids, offsets = from_binary(packed_ids, np.uint32)
        return np.diff(offsets) + 1, np.insert(ids, offsets[1:], self.end_id)


class _CachedTokenizer:
    """A tokenizer wrapper that returns packed 32-bit token IDs and caches frequent words."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def encode_words(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        # Dictionary indices follow first-occurrence order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        vocabulary = dict_encoded.dictionary
        word_idx = dict_encoded.indices[num_cached:]
        ids = pa.concat_arrays(
            [self._ids, self._encode_in_lines(_to_python_list(vocabulary[num_cached:]))]
        )

        counts = np.bincount(word_idx.to_numpy(), minlength=len(vocabulary)).astype(
            np.float32
        )
        counts[:num_cached] += _FADING * self._uses
        cacheable = np.flatnonzero(
            pc.binary_length(vocabulary).to_numpy() <= _LONGEST_REMEMBERED_WORD
        )
        top_idx = cacheable[
            np.argsort(-counts[cacheable], kind="stable")[:_REMEMBERED_WORDS]
        ]
        self._words, self._ids, self._uses = (
            vocabulary.take(top_idx),
            ids.take(top_idx),
            counts[top_idx],
        )
        return ids.take(word_idx)

    def _encode_in_lines(self, words: Sequence[str]) -> pa.Array:
        ids, token_starts = array("I"), array("q")
        word_starts = counts_to_offsets([len(word) + 1 for word in words])
        for i in range(0, len(words), _WORDS_PER_LINE):
            line, line_offset = words[i : i + _WORDS_PER_LINE], int(word_starts[i])
            encoding = self.tokenizer.encode(" ".join(line), add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.fromlist(
                [line_offset + start for start, _ in encoding.offsets]
            )
        return to_binary(
            np.array(ids, np.uint32), np.searchsorted(token_starts, word_starts)
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _CachedTokenizer:
    """Load and cache the tokenizer. Spark reuses workers, so later tasks reuse it and its word cache."""
    return _CachedTokenizer(definition)


def _to_python_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()
