"""Test substring deduplication against a brute-force index of every word window."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import substring_dedup
from tallyworks.llm.common.arrays import from_binary
from tallyworks.llm.common.hashing import mix64
from tallyworks.llm.methods import anchors
from tallyworks.llm.methods.suffix_trees import PrefixPlan, PassageSuffixes, Subtree
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_unchanged_rows,
    make_documents_df,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import assert_rows, make_df, rows, measure_shuffle_bytes


def brute_force_substring_dedup(records, window_size):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in records]
    first_doc = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - window_size + 1):
            first_doc.setdefault(tuple(words[i : i + window_size]), doc_id)
    for doc_id, words in tokenized:
        removed = set()
        for i in range(len(words) - window_size + 1):
            if (
                doc_id is not None
                and first_doc[tuple(words[i : i + window_size])] < doc_id
            ):
                removed.update(range(i, i + window_size))
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, cleaned_text, len(words), len(removed)


def find_duplicate_spans(texts, depth, shift=0):
    """Build ``PassageSuffixes`` with one word per letter and the low ``shift`` hash bits zeroed."""
    zeros = np.zeros(len(texts), np.int32)
    words = [
        (mix64(np.frombuffer(text.encode(), np.uint8)) << shift).tobytes()
        for text in texts
    ]
    columns = {
        "doc_id": np.arange(len(texts)),
        "version": zeros,
        "position": zeros,
        "words": words,
    }
    return PassageSuffixes(pa.record_batch(columns), depth)


@pytest.mark.parametrize(
    "shift", [0, 16], ids=["usual labels", "all shallow labels collide"]
)
@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=4, max_size=14), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_subtree_reports_only_maximal_repeat_boundaries(shift, texts, depth):
    def seen_earlier(doc_id, start, end):
        in_bounds = start >= 0 and end <= len(texts[doc_id])
        return in_bounds and any(
            texts[doc_id][start:end] in text for text in texts[:doc_id]
        )

    repeats = [
        (
            doc_id,
            0,
            i,
            not seen_earlier(doc_id, i - 1, i + depth),
            not seen_earlier(doc_id, i, i + depth + 1),
        )
        for doc_id, text in enumerate(texts)
        for i in range(len(text))
        if seen_earlier(doc_id, i, i + depth)
    ]
    passages = find_duplicate_spans(texts, depth, shift)
    result = Subtree(passages.suffixes(np.arange(len(passages)), [])).repeat_ends(depth)
    assert sorted(zip(*result.to_pydict().values())) == [
        repeat for repeat in repeats if repeat[3] or repeat[4]
    ]


def test_extends_only_frequent_prefixes():
    passages = find_duplicate_spans(["abc", "abd", "axy", "pqr", "pst"], 3)
    first_suffix = np.array([0])
    plan = PrefixPlan(
        {length: passages.prefixes(first_suffix, length) for length in (1, 2, 3)}
    )
    prefixes, unassigned = plan.route(passages)
    lengths = enumerate([3, 3, 2, 1, 1])
    assert prefixes.tolist() == [
        passages.prefixes(np.array([i]), n)[0] for i, n in lengths
    ]
    assert unassigned.tolist() == [0]


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    passage = " ".join(random_words(random.Random(1), 13))
    num_docs = 8000
    columns = {
        "doc_id": np.arange(num_docs),
        "version": np.zeros(num_docs, "i4"),
        "text": [passage] * num_docs,
    }
    partitioned = anchors.partition_anchors(
        anchors.compute_anchors(pa.record_batch(columns), 13), 8
    )
    records, offsets = from_binary(partitioned["records"], anchors.ANCHOR_DTYPE)
    assert records["shared"].all() and np.diff(offsets).max() < num_docs / 6


def test_merges_adjacent_shared_windows(spark):
    windows = [
        (1, 0, 4, 3),
        (1, 0, 0, 4),
        (1, 0, 0, 4),
        (1, 0, 8, 2),
        (1, 5, 7, 1),
        (2, 0, 10, 1),
    ]
    no_duplicates = make_df(spark, "doc_id long, version int", [])
    spans = substring_dedup._merge_shared_windows(
        make_df(spark, anchors.SHARED_WINDOWS_SCHEMA, windows), no_duplicates
    )
    assert_rows(spans, (1, 0, [(0, 7), (8, 10)]), (1, 5, [(7, 8)]), (2, 0, [(10, 11)]))


@pytest.mark.parametrize(
    ("min_words", "group_suffixes"), [(13, 3000), (13, 400_000), (1, 3000)]
)
def test_matches_brute_force_on_skew_near_duplicates_and_edge_cases(
    spark, scattered, min_words, group_suffixes
):
    rng = random.Random(9)
    hot_passage, base, short_passage, single_doc_passage = (
        random_words(rng, length) for length in (30, 200, 12, 20)
    )
    word_lists = [
        *(
            random_words(rng, 9)
            + hot_passage[: rng.randint(10, 40)]
            + random_words(rng, 9)
            for _ in range(400)
        ),
        *(apply_random_edits(rng, base, rng.randrange(12)) for _ in range(8)),
        *(
            random_words(rng, 3) + short_passage + random_words(rng, 3)
            for _ in range(3)
        ),
        *(random_words(rng, 120, vocabulary=2) for _ in range(6)),
        *[
            single_doc_passage * 3,
            ["la"] * 12,
            ["la"] * 13,
            ["la"] * 900,
            [word.upper() for word in base],
        ],
        random_words(rng, 30_000, vocabulary=10**6) + base[50:63],
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    duplicate_text = " ".join(random_words(rng, 20))
    records = [
        *enumerate(texts, -5),
        *[
            (None, " ".join(base)),
            (900, duplicate_text),
            (900, duplicate_text),
            (900, " ".join(hot_passage)),
            (901, duplicate_text),
        ],
    ]
    cleaned = remove_duplicate_substrings(
        make_documents_df(spark, records), min_words, group_suffixes
    )
    result = cleaned.select("doc_id", "text", "n_words", "n_removed")
    assert_rows(result, *brute_force_substring_dedup(records, min_words))


def test_reports_removed_spans_and_preserves_other_columns(spark):
    docs = make_documents_df(
        spark, [(1, "a b c d e"), (2, "p q r"), (3, "x a b c d y p q r"), (4, None)]
    )
    cleaned = remove_duplicate_substrings(docs, min_words=3)
    removed = dict(rows(cleaned.select("doc_id", "removed")))
    assert removed == {1: [], 2: [], 3: [(1, 5), (6, 9)], 4: []}
    expected = [(1, "a b c d e"), (2, "p q r"), (3, "x y"), (4, "")]
    assert_unchanged_rows(
        cleaned.drop("n_words", "n_removed", "removed"), docs, expected
    )


def test_shuffles_text_once_to_join_duplicate_spans(spark, no_broadcast):
    rng = random.Random(3)
    passage = random_words(rng, 20)
    texts = [" ".join(random_words(rng, 2000) + passage) for _ in range(10)]
    cleaned = remove_duplicate_substrings(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert 1 < measure_shuffle_bytes(cleaned) / len("".join(texts).encode()) < 1.2


def test_preserves_column_order_with_null_and_duplicate_ids(spark, no_broadcast):
    records = [
        ("a b", None, 1),
        ("a b c", "x", 2),
        ("d", "y", 2),
        ("a b", "", None),
        (None, "z", 3),
    ]
    cleaned = remove_duplicate_substrings(
        make_df(spark, "text string, `a.b` string, doc_id int", records), 2
    )
    assert cleaned.columns == [
        "text",
        "a.b",
        "doc_id",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert_rows(
        cleaned.drop("removed"),
        ("a b", None, 1, 2, 0),
        ("c", "x", 2, 3, 2),
        ("d", "y", 2, 1, 0),
        ("a b", "", None, 2, 0),
        ("", "z", 3, 0, 0),
    )


def test_suffix_trees_index_each_distinct_text_once(spark, any_size, monkeypatch):
    indexed_ids = set()
    original_repeat_ends = substring_dedup._repeat_ends

    def spy_repeat_ends(passages, *args):
        indexed_ids.update(passage.doc_id for passage in passages.collect())
        return original_repeat_ends(passages, *args)

    monkeypatch.setattr(substring_dedup, "_repeat_ends", spy_repeat_ends)
    records = [
        *[(doc_id, "a b c") for doc_id in (None, 7, 7, 2, 2, *range(100, 140))],
        *[(7, "p q r"), (8, "a  b\tc"), (9, "x a b c y")],
        *[(10, "a b"), (11, "a b"), (12, None), (13, None), (14, "")],
    ]
    cleaned = remove_duplicate_substrings(
        make_documents_df(spark, records), min_words=3
    )
    result = cleaned.select("doc_id", "text", "n_words", "n_removed")
    assert_rows(result, *brute_force_substring_dedup(records, 3))
    assert_rows(cleaned.filter("doc_id = 100").select("removed"), ([(0, 3)],))
    assert indexed_ids == {2, 8, 9}


def test_empty_input(spark):
    assert_rows(remove_duplicate_substrings(make_documents_df(spark, [])))
