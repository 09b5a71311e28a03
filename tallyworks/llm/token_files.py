"""Store a corpus as token ids in Arrow stream files that a trainer can memory-map.

The output folder contains the shards (see ``methods.token_shards``) and an ordered manifest.
"""

from __future__ import annotations

import json
import os
import zlib
from dataclasses import asdict
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.ordering import ascending
from tallyworks.llm.common.arrays import counts_to_offsets
from tallyworks.llm.common.documents import select_id_and_text
from tallyworks.llm.common.files import creating, publish_new_folder, open_file
from tallyworks.llm.common.tasks import CHUNK_BYTES, Batches, map_batches, split_batches
from tallyworks.llm.methods.encoding import Encoder
from tallyworks.llm.methods.token_shards import (
    EncodedDocuments,
    ShardLayout,
    read_documents,
)
from tallyworks.operators.skew import ROW_HASH_COLUMN, with_row_hash
from tallyworks.sources.folders import Folder

MANIFEST_FILE = "_manifest.json"


def write_token_files(
    docs: DataFrame,
    path: str | os.PathLike,
    encoder: Encoder,
    sequence_length: int = 2048,
) -> int:
    """Tokenize each text in full, write the ids in ``doc_id`` order and return the token count.

    ``path`` must be a new folder and only becomes visible once complete. The texts are
    range-partitioned by id in one shuffle, and each task encodes its range directly into a shard.

    Null or empty text produces only the EOS token. Rows are not deduplicated, so duplicate
    documents are repeated in training. Rows that share an id are written consecutively in a
    deterministic order, and null ids sort last. Empty input produces a folder with no shards.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    layout = ShardLayout(sequence_length, encoder.id_type, encoder.end_id)
    rows = with_row_hash(select_id_and_text(docs)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    # The last key limits skew by letting a heavily duplicated row span several range partitions.
    sort_keys = [ascending("doc_id"), "text_hash", ROW_HASH_COLUMN]
    sorted_docs = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    with publish_new_folder(docs.sparkSession, path) as folder:
        uri = folder.uri()

        def write_shard(batches: Batches) -> Batches:
            chunks = split_batches(
                batches, "text", 2 * CHUNK_BYTES if encoder.by_word else CHUNK_BYTES
            )
            encoded = (
                EncodedDocuments(chunk["doc_id"], *encoder.encode(chunk["text"]))
                for chunk in chunks
            )
            if first_chunk := next(encoded, None):
                file_name = f"part-{TaskContext.get().partitionId():07d}.arrows"
                with creating(uri, file_name) as stream:
                    num_tokens = layout.write(stream, chain([first_chunk], encoded))
                yield pa.record_batch({"file": [file_name], "tokens": [num_tokens]})

        # Collects at most one row per shuffle partition.
        shards = sorted(
            map_batches(sorted_docs, write_shard, "file string, tokens long").collect()
        )
        manifest = asdict(layout) | {"shards": [shard.asDict() for shard in shards]}
        folder.write_note(MANIFEST_FILE, json.dumps(manifest, indent=1))
    return sum(shard.tokens for shard in shards)


def read_token_files(
    spark: SparkSession, path: str | os.PathLike, with_ids: bool = True
) -> DataFrame:
    """Return one row per stored document, reading each shard in its own task.

    ``start`` is the document's global token offset and ``n_tokens`` its token count, both excluding
    padding. ``ids_crc32`` is the checksum of its token ids as little-endian 32-bit integers. The
    ids themselves are returned in ``token_ids`` if ``with_ids`` is true.
    """
    folder = Folder(spark, path)
    uri = folder.uri()
    shards = json.loads(folder.read_note(MANIFEST_FILE))["shards"]
    shard_offsets = [0, *accumulate(shard["tokens"] for shard in shards)]

    def read_shards(batches: Batches) -> Batches:
        for shard_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            token_offset = shard_offsets[shard_id]
            with open_file(f"{uri}/{shards[shard_id]['file']}") as file:
                for documents in read_documents(file):
                    yield _build_document_batch(documents, token_offset, with_ids)
                    token_offset += len(documents.tokens)
            if token_offset != shard_offsets[shard_id + 1]:
                raise OSError(
                    f"{shards[shard_id]['file']} does not hold what the manifest says"
                )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    shard_ids = spark.range(len(shards), numPartitions=max(len(shards), 1))
    return map_batches(
        shard_ids, read_shards, schema + ", token_ids array<int>" * with_ids
    )


def _build_document_batch(
    documents: EncodedDocuments, token_offset: int, with_ids: bool
) -> pa.RecordBatch:
    token_ids = documents.tokens.astype("<i4")
    offsets = counts_to_offsets(documents.counts)
    checksums = [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)]
    columns = {
        "doc_id": documents.doc_ids,
        "start": token_offset + offsets[:-1],
        "n_tokens": documents.counts,
        "ids_crc32": np.array(checksums, np.int64),
    }
    if with_ids:
        columns["token_ids"] = pa.ListArray.from_arrays(offsets, token_ids)
    return pa.record_batch(columns)
