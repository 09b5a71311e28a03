"""Token shard format: an Arrow IPC stream of uncompressed batches of fixed-length sequences.

Documents are packed contiguously and may span sequence boundaries. Only the last sequence in a
shard is padded. Each row is one sequence:

    input_ids       fixed_size_list<uint16 or uint32>
    attention_mask  fixed_size_list<bool>, false on padding
    doc_ids         list<int64>, the documents that start in the sequence
    doc_starts      list<int32>, their start offsets within the sequence
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyworks.llm.common.arrays import counts_to_offsets

_IDS_PER_BATCH = 1 << 19


class EncodedDocuments(NamedTuple):
    """A batch of complete documents: their ids, token ``counts`` and concatenated ``tokens``."""

    doc_ids: pa.Array
    counts: np.ndarray
    tokens: np.ndarray


class _TokenChunk(NamedTuple):
    """Contiguous tokens, with the ids and offsets of the documents that start within them."""

    doc_ids: pa.Array
    starts: np.ndarray
    tokens: np.ndarray

    @classmethod
    def empty(cls) -> _TokenChunk:
        return cls(
            pa.array([], pa.int64()), np.zeros(0, np.int64), np.zeros(0, np.uint16)
        )

    def followed_by(self, other: _TokenChunk) -> _TokenChunk:
        return _TokenChunk(
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.starts, other.starts + len(self.tokens)]),
            np.concatenate([self.tokens, other.tokens]),
        )

    def cut_at(self, offset: int) -> tuple[_TokenChunk, _TokenChunk]:
        doc_index = np.searchsorted(self.starts, offset)
        head = _TokenChunk(
            self.doc_ids[:doc_index], self.starts[:doc_index], self.tokens[:offset]
        )
        return head, _TokenChunk(
            self.doc_ids[doc_index:],
            self.starts[doc_index:] - offset,
            self.tokens[offset:],
        )


@dataclass(frozen=True)
class ShardLayout:
    """A shard's sequence length, NumPy dtype for token ids, and padding token id."""

    sequence_length: int
    id_type: str
    pad_id: int

    def write(
        self, stream: pa.NativeFile, documents: Iterable[EncodedDocuments]
    ) -> int:
        """Write a shard, buffering only one batch at a time, and return its token count."""
        tokens_per_batch = (
            max(_IDS_PER_BATCH // self.sequence_length, 1) * self.sequence_length
        )
        pending, total_tokens = _TokenChunk.empty(), 0
        with pa.ipc.new_stream(stream, self._batch(pending).schema) as writer:
            for doc_ids, counts, tokens in documents:
                pending = pending.followed_by(
                    _TokenChunk(doc_ids, counts_to_offsets(counts)[:-1], tokens)
                )
                total_tokens += len(tokens)
                while len(pending.tokens) > tokens_per_batch:
                    chunk, pending = pending.cut_at(tokens_per_batch)
                    writer.write_batch(self._batch(chunk))
            writer.write_batch(self._batch(pending))
        return total_tokens

    def _batch(self, chunk: _TokenChunk) -> pa.RecordBatch:
        seq_length = self.sequence_length
        num_tokens = len(chunk.tokens)
        input_ids = np.full(
            num_tokens + -num_tokens % seq_length, self.pad_id, self.id_type
        )
        input_ids[:num_tokens] = chunk.tokens
        mask = np.arange(len(input_ids)) < num_tokens
        list_offsets = np.searchsorted(
            chunk.starts, np.arange(0, len(input_ids) + 1, seq_length)
        )
        doc_starts = (chunk.starts % seq_length).astype(np.int32)
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(input_ids, seq_length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_length),
                "doc_ids": pa.ListArray.from_arrays(list_offsets, chunk.doc_ids),
                "doc_starts": pa.ListArray.from_arrays(list_offsets, doc_starts),
            }
        )


def read_documents(file: pa.NativeFile) -> Iterator[EncodedDocuments]:
    """Yield the documents of a shard in order, one batch at a time."""
    pending = _TokenChunk.empty()
    for batch in pa.ipc.open_stream(file):
        sequences = batch["input_ids"]
        doc_starts = batch["doc_starts"]
        tokens = (
            sequences.flatten().filter(batch["attention_mask"].flatten()).to_numpy()
        )
        row_indices = doc_starts.value_parent_indices().to_numpy()
        starts = (
            row_indices * sequences.type.list_size + doc_starts.flatten().to_numpy()
        )
        pending = pending.followed_by(
            _TokenChunk(batch["doc_ids"].flatten(), starts, tokens)
        )
        if len(pending.starts) > 1:
            complete, pending = pending.cut_at(pending.starts[-1])
            yield _chunk_to_documents(complete)
    yield _chunk_to_documents(pending)


def _chunk_to_documents(chunk: _TokenChunk) -> EncodedDocuments:
    doc_ids, starts, tokens = chunk
    return EncodedDocuments(doc_ids, np.diff(starts, append=len(tokens)), tokens)


class ShardReader:
    """Random access to a shard's sequences for training. Does not require Spark.

    Given ``pyarrow.memory_map(path)``, it reads only the batch headers, and every sequence is a
    zero-copy view of the mapped file.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._batches = list(pa.ipc.open_stream(file))
        self._size = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask of one sequence."""
        batch_index, row = divmod(range(self._size)[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )
