"""Test decontamination against brute-force greedy string tiling. Benchmark items are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.common.hashing import mix64
from tallyworks.llm.common.words import TokenizedTexts
from tallyworks.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tallyworks.llm.methods.tiling import SeedIndex, greedy_tiles
from tallyworks.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_unchanged_rows,
    make_documents_df,
    random_words,
)
from tests.support import assert_rows, make_df, rows

ITEM_SCHEMA = "item_id long, text string"
sequence_strategy = st.lists(st.integers(0, 2), max_size=18)


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    tiles.append((item_start, doc_start, length))
                    item[item_start : item_start + length] = [
                        "used in the item"
                    ] * length
                    doc[doc_start : doc_start + length] = [
                        "used in the document"
                    ] * length
    return tiles


@settings(max_examples=400)
@given(sequence_strategy, sequence_strategy, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    hashed = (mix64(np.array(sequence, np.int64)) for sequence in (item, doc))
    assert greedy_tiles(*hashed, min_match) == brute_force_tiles(item, doc, min_match)


@settings(max_examples=200)
@given(
    st.lists(sequence_strategy, max_size=4),
    st.lists(sequence_strategy, max_size=4),
    st.floats(0.1, 1),
)
def test_seed_index_finds_all_pairs_meeting_min_coverage(items, docs, min_coverage):
    def tokenize(sequences):
        return TokenizedTexts.exact(
            pa.array([" ".join(map(str, seq)) for seq in sequences], pa.string())
        )

    def compute_coverage(item, doc):
        return sum(tile[2] for tile in brute_force_tiles(item, doc, 3)) / max(
            len(item), 1
        )

    indexed_pairs = product(enumerate(docs), enumerate(items))
    pairs = [
        (d, i, compute_coverage(item, doc)) for (d, doc), (i, item) in indexed_pairs
    ]
    matches = SeedIndex(tokenize(items), 3).matches(tokenize(docs), min_coverage)
    assert [match[:3] for match in matches] == [
        pair for pair in pairs if pair[2] >= min_coverage
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_detects_reordered_passages_and_handles_edge_cases(
    spark, scattered, block_bytes
):
    item = [f"q{i}" for i in range(20)]
    other_item = [f"r{i}" for i in range(8)]
    noise = random_words(random.Random(4), 200_000)
    reordered = [*item[14:], "so", *item[:6], "and", *item[6:14]]
    contaminated = {
        10: (reordered, 1, 1, 1.0),
        11: (noise + item[5:15], 1, 1, 0.5),
        12: ([f"“{word.upper()},”" for word in item + other_item], 2, 1, 1.0),
    }
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (20, " ".join(item[:9] * 3)),
            (21, " ".join(item[::-1])),
            (22, "yes"),
            (22, "yes"),
        ],
        (None, " ".join(item)),
    ]
    docs = make_documents_df(
        spark,
        clean + [(doc_id, " ".join(case[0])) for doc_id, case in contaminated.items()],
    )
    items = [(1, " ".join(item))] * 2 + [
        (2, " ".join(other_item)),
        (3, "yes"),
        (4, None),
        (None, ""),
    ]
    benchmark = make_df(
        spark, ITEM_SCHEMA, [*items, (5, " ".join(f"s{i}" for i in range(20)))]
    )

    matches = find_benchmark_matches(docs, benchmark, block_bytes=block_bytes)
    [(tiles,)] = rows(matches.filter("doc_id = 10").select("tiles"))
    assert tiles == [(6, 14, 8), (0, 7, 6), (14, 0, 6)]
    assert_rows(
        flag_contaminated(docs, matches),
        *[(doc_id, False, 0, None, None) for doc_id, _ in clean],
        *[(doc_id, True, *case[1:]) for doc_id, case in contaminated.items()],
    )
    assert_unchanged_rows(drop_contaminated(docs, matches), docs, clean)


def test_flags_sample_documents_containing_verbatim_items(spark, sample_tables):
    docs, items = (
        rows(spark.read.parquet(f"{sample_tables}/{name}.parquet"))
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {doc[0] for doc in docs if any(item[1] in doc[1] for item in items)}
    result = benchmark_contamination(spark, sample_tables).collect()
    assert len(result) == len(docs)
    assert verbatim_ids and verbatim_ids <= {
        row.doc_id for row in result if row.coverage == 1
    }
    assert sum(row.contaminated for row in result) <= 1.2 * len(verbatim_ids)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_input(spark, docs, items):
    assert_rows(
        find_benchmark_matches(
            make_documents_df(spark, docs), make_df(spark, ITEM_SCHEMA, items)
        )
    )
