"""Test token files against a reference that tokenizes each document individually."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm.methods import encoding, token_shards
from tallyworks.llm.methods.encoding import Encoder
from tallyworks.llm.methods.token_shards import (
    EncodedDocuments,
    ShardReader,
    ShardLayout,
    read_documents,
)
from tallyworks.llm.queries import TOKENIZER_FILE, stored_token_ids
from tallyworks.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import assert_rows, rows

BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def expected_rows(records, name=TOKENIZER_FILE, end_id=1):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    offset = 0
    for doc_id, text in sorted(records, key=lambda row: (row[0] is None, row[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids
        offset += len(ids)


@pytest.fixture(scope="module")
def encoders():
    return [
        Encoder.from_file(tokenizer_path(), 1, by_word) for by_word in (True, False)
    ]


fragment_strategy = st.sampled_from(
    [*"aΣİ'\"s1. \n\x1c\x85\u00a0\u0301", "<|endoftext|>", "x" * 50]
)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(fragment_strategy | st.text(max_size=3), max_size=9).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "_REMEMBERED_WORDS", 20)
        by_word, by_text = (
            encoder.encode(pa.array(["cut off", *texts])[1:]) for encoder in encoders
        )
    np.testing.assert_equal(by_word, by_text)


def test_per_word_encoding_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="word by word"):
        Encoder.from_file(tokenizer_path(BYTE_LEVEL_FILE), 1, by_word=True)


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(1, 30), min_size=1, max_size=5), min_size=1, max_size=5
    )
)
def test_documents_round_trip_across_sequence_and_batch_boundaries(lengths_by_batch):
    batches = [
        EncodedDocuments(
            pa.array(lengths), np.array(lengths), np.arange(sum(lengths)) % 3
        )
        for lengths in lengths_by_batch
    ]
    stream = pa.BufferOutputStream()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_shards, "_IDS_PER_BATCH", 8)
        ShardLayout(4, "uint16", 1).write(stream, batches)
    loaded_batches = list(read_documents(pa.BufferReader(stream.getvalue())))
    for expected, actual in zip(zip(*batches), zip(*loaded_batches)):
        np.testing.assert_equal(np.concatenate(actual), np.concatenate(expected))


def test_sequences_are_zero_copy_views_of_memory_mapped_file(tmp_path):
    tokens = np.arange(1_200_003) % 60_000
    path = str(tmp_path / "shard")
    with pa.OSFile(path, "wb") as stream:
        encoded = EncodedDocuments(pa.array([5]), np.array([len(tokens)]), tokens)
        ShardLayout(1000, "uint16", 9).write(stream, [encoded])

    with pa.memory_map(path) as file:
        shard = ShardReader(file)
        file.seek(0)
        mapped = file.read_buffer()
        assert len(shard) == 1201
        for index in (0, 523, 524, 1199):
            ids, mask = shard[index]
            np.testing.assert_equal(ids, tokens[index * 1000 : (index + 1) * 1000])
            assert mask.true_count == 1000
            for address in (ids.ctypes.data, mask.buffers()[1].address):
                assert mapped.address <= address < mapped.address + mapped.size
        ids, mask = shard[-1]
        assert ids.tolist() == [0, 1, 2] + [9] * 997
        assert mask.to_pylist() == [True] * 3 + [False] * 997
        with pytest.raises(IndexError):
            shard[1201]


@pytest.mark.parametrize(
    ("name", "end_id", "id_type"),
    [(TOKENIZER_FILE, 1, pa.uint16()), (BYTE_LEVEL_FILE, 70_000, pa.uint32())],
)
def test_round_trip_across_multiple_shards(
    spark, tmp_path, scattered, name, end_id, id_type
):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        '"quoted" ""',
        *(" ".join(random_words(rng, length)) for length in range(150)),
    ]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    records += [
        (None, "last"),
        *[(2**60, "thrice")] * 3,
        (600, " ".join(random_words(rng, 150_000))),
    ]
    encoder = Encoder.from_file(
        tokenizer_path(name), end_id, by_word=name == TOKENIZER_FILE
    )
    tokens_written = write_token_files(
        make_documents_df(spark, records), tmp_path / "ids", encoder, 64
    )

    expected = list(expected_rows(records, name, end_id))
    assert tokens_written == sum(row[2] for row in expected)
    assert rows(read_token_files(spark, tmp_path / "ids")) == expected
    shards = sorted((tmp_path / "ids").glob("*.arrows"))
    schema = pa.ipc.open_stream(shards[0]).schema
    assert len(shards) > 3
    assert schema.types[:2] == [pa.list_(id_type, 64), pa.list_(pa.bool_(), 64)]

    # Simulate corruption by overwriting one shard with another.
    shards[0].write_bytes(shards[1].read_bytes())
    with pytest.raises(Exception, match="does not hold what the manifest says"):
        read_token_files(spark, tmp_path / "ids").collect()


def test_sample_documents_match_reference_encoding(spark, sample_tables):
    docs = rows(
        spark.read.parquet(f"{sample_tables}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    assert_rows(
        stored_token_ids(spark, sample_tables),
        *[row[:4] for row in expected_rows(docs)],
    )


def test_empty_input(spark):
    assert_rows(stored_token_ids(spark, {"documents": make_documents_df(spark, [])}))
