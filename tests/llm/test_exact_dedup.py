"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import exact_dedup
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_unchanged_rows, make_documents_df
from tests.support import assert_rows, rows

DOCUMENT_ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS * 2,
            "a b",
            "a \r\n b",
            "a\tb",
            " a b",
            "a b ",
            "A b",
            "a\u00a0b",
        ]
    ),
    *(
        (doc_id, "hot text" if doc_id % 3 else f"rare {doc_id}")
        for doc_id in range(300, 100, -1)
    ),
    *[
        (101, "hot text"),
        (None, "hot text"),
        (None, "nameless"),
        (400, "twice"),
        (400, "twice"),
    ],
]


def group_duplicates(records):
    groups = defaultdict(list)
    for doc_id, text in sorted(records, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return groups


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(b"aaaaabbcdefg")), max_size=6), st.integers(1, 5)
)
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    digests = [[bytes([code]) for code in batch] for batch in batches]
    record_batches = [
        pa.record_batch({"digest": pa.array(batch, pa.binary())}) for batch in digests
    ]
    summary = dict(
        zip(*exact_dedup.misra_gries(record_batches, counters).to_pydict().values())
    )
    exact_counts = Counter(digest for batch in digests for digest in batch)
    assert len(summary) <= counters
    for digest, count in exact_counts.items():
        assert (
            0 <= count - summary.get(digest, 0) <= exact_counts.total() / (counters + 1)
        )


@pytest.mark.parametrize("counters", [1, 8, 4096])
def test_result_is_independent_of_hot_key_threshold(spark, scattered, counters):
    docs = make_documents_df(spark, DOCUMENT_ROWS)
    groups = group_duplicates(DOCUMENT_ROWS)
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            doc_id == group[0][0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for doc_id, _ in group
    ]
    assert_rows(exact_dedup.find_exact_duplicates(docs, counters), *expected)
    deduplicated = exact_dedup.drop_exact_duplicates(docs, counters)
    assert_unchanged_rows(deduplicated, docs, [group[0] for group in groups.values()])


def test_frequent_digests_exclude_false_positives(spark):
    digest = F.expr(
        "binary(CASE WHEN id < 300 THEN 'a' WHEN id < 490 THEN 'b' ELSE 'c' END)"
    )
    digests = spark.range(1000).select(
        F.col("id").alias("doc_id"), digest.alias("digest")
    )
    assert_rows(
        exact_dedup.find_frequent_digests(digests, 9), (b"a", 0, 300), (b"c", 490, 510)
    )


def test_hot_key_rows_are_spread_across_partitions(spark, scattered):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs = spark.range(0, 30_000, 1, 8).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    result = exact_dedup.find_exact_duplicates(docs).select(
        "group_size", F.spark_partition_id()
    )
    partition_counts = Counter(
        partition_id for size, partition_id in rows(result) if size == 10_000
    )
    assert partition_counts.total() == 10_000 and max(partition_counts.values()) <= 5000


def test_empty_input(spark):
    assert_rows(exact_dedup.find_exact_duplicates(make_documents_df(spark, [])))
    assert_rows(exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])))
