"""Test source mixing: targets against iterative reallocation, and sampling against a plain sort."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm.mixing import (
    MixConfig,
    letter_share,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tallyworks.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_unchanged_rows,
    make_documents_df,
    split_words,
)
from tests.support import assert_rows, count_operator, get_physical_plan, rows

SOURCE_COLUMN_DDL = ", source string"


def expected_allocation(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        shares = {source: budget_per_weight * weights[source] for source in uncapped}
        over_limit = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_limit:
            return capped | shares
        capped |= {source: max_epochs * sizes[source] for source in over_limit}
    return capped


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), max_size=7),
    st.floats(0, 3),
)
def test_targets_match_iterative_reallocation(sources, scale):
    sizes, weights = (
        {str(i): pair[field] for i, pair in enumerate(sources)} for field in (0, 1)
    )
    targets = compute_source_targets(sizes, MixConfig(weights, scale))
    expected = expected_allocation(sizes, weights, scale * sum(sizes.values()), 2)
    assert {
        source: float(target) for source, target in targets.items()
    } == pytest.approx(expected)


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets({"a": 1}, MixConfig({"a": -1}))


def test_takes_full_epochs_then_smallest_sampling_keys(spark, scattered):
    rng = random.Random(5)
    records = [
        (doc_id, "w " * rng.randrange(1, 40), rng.choice("aab"), rng.random())
        for doc_id in range(900)
    ]
    docs = make_documents_df(spark, records, f"{SOURCE_COLUMN_DDL}, worth double")
    config = MixConfig(
        {"a": 1, "b": 2},
        scale=1.1,
        max_epochs=3,
        quality=lambda: F.col("worth"),
        seed=9,
    )
    plan = {row.doc_id: row for row in plan_mix(docs, config).collect()}

    hashes = dict(rows(docs.select("doc_id", F.xxhash64("doc_id", F.lit(9)))))
    keys = {
        row[0]: -math.log(hashes[row[0]] % 2**64 / 2**64) / row[3] for row in records
    }
    for source, expected_epochs in (("a", 0), ("b", 2)):
        ordered = [
            plan[doc_id]
            for doc_id in sorted(keys, key=keys.get)
            if plan[doc_id].source == source
        ]
        epochs, remainder = divmod(ordered[0].target, ordered[0].source_size)
        assert epochs == expected_epochs
        for row in ordered:
            assert row.copies == epochs + (remainder > row.size / 2)
            remainder -= row.size


def test_sampling_probability_scales_with_quality(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("source")
    )
    config = MixConfig(
        {"a": 1},
        0.05,
        size=lambda: F.lit(1),
        quality=lambda: 1 + F.col("doc_id") % 2 * 3,
    )
    sample_counts = dict(
        rows(plan_mix(docs, config).groupBy(F.col("doc_id") % 2).agg(F.sum("taken")))
    )
    assert sum(sample_counts.values()) == 2000
    assert sample_counts[1] / sample_counts[0] == pytest.approx(3.9, rel=0.15)


def test_replicates_edge_case_rows_unchanged_without_shuffle(spark):
    records = [
        *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(20, "a b", None), (20, "a b", None), (None, "c d", None), (21, "1 2", None)],
        *[(30, None, "no words"), (31, "left out", "no weight")],
    ]
    docs = make_documents_df(spark, records, SOURCE_COLUMN_DDL)
    config = MixConfig({"odd": 9, None: 1, "no words": 1}, 1.35)
    plan = plan_mix(docs, config).collect()
    assert sorted(row.size for row in plan) == sorted(
        len(split_words(row[1])) for row in records
    )
    copies = {row.doc_id: row.copies for row in plan}
    assert copies == dict.fromkeys(range(8), 2) | {20: 1, None: 1, 21: 0, 30: 0, 31: 0}

    mixed = mix_sources(docs, config)
    assert count_operator("Exchange", get_physical_plan(mixed)) == 0
    assert_unchanged_rows(
        mixed, docs, [row for row in records for _ in range(copies[row[0]])]
    )


def test_invalid_quality_scores_rank_last(spark):
    records = [
        (doc_id, "w", "a", quality)
        for doc_id, quality in enumerate([None, math.nan, -1.0, 0.0, 1e-9])
    ]
    docs = make_documents_df(
        spark, [*records, (5, "w", "a", math.inf)], f"{SOURCE_COLUMN_DDL}, worth double"
    )
    plan = plan_mix(docs, MixConfig({"a": 1}, 1 / 3, quality=lambda: F.col("worth")))
    assert_rows(plan.filter("copies = 1").select("doc_id"), (4,), (5,))


def test_letter_share(spark):
    docs = make_documents_df(spark, enumerate(["aZé", "a1 @[`{.", None]))
    assert_rows(docs.select("doc_id", letter_share()), (0, 1.0), (1, 0.125), (2, 0.0))


def test_sample_mix_meets_source_targets(spark, sample_tables):
    by_source = defaultdict(list)
    for row in source_mix(spark, sample_tables).collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in by_source[source])
        for source in sorted(by_source)
    }
    weights = dict(zip(sizes, [3, 1, 2] * len(sizes)))
    for source, target in expected_allocation(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        source_rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_empty_input(spark):
    assert_rows(
        plan_mix(make_documents_df(spark, [], SOURCE_COLUMN_DDL), MixConfig({}))
    )
