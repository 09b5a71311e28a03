"""Tests for the ranking operators against a pure Python reference."""

from __future__ import annotations

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.functions.ordering import ascending, descending, rank_key
from tallyworks.operators import ranking
from tests.support import assert_rows, make_df, rows

cell_strategy = st.none() | st.integers(-1, 2)
triples_strategy = st.lists(
    st.tuples(cell_strategy, cell_strategy, cell_strategy), max_size=30
)


def sort_by_rank(group):
    """Sort by ``a`` descending and ``b`` ascending, treating null as the largest value."""

    def null_to_inf(value):
        return math.inf if value is None else value

    return sorted(group, key=lambda row: (-null_to_inf(row[1]), null_to_inf(row[2])))


@given(triples_strategy, st.sampled_from([1, 3, 5000]), st.integers(1, 4))
def test_top_k_per_key_is_independent_of_partitioning(spark, values, k, num_partitions):
    df = make_df(spark, "key int, a int, b int", values).repartition(num_partitions)
    expected = [
        (*row, rank)
        for key in {row[0] for row in values}
        for rank, row in enumerate(
            sort_by_rank(row for row in values if row[0] == key)[:k], 1
        )
    ]
    order = [descending("a"), ascending("b")]
    assert_rows(ranking.top_k_per_key(df, ["key"], order, k, "rank"), *expected)


def test_two_stage_top_k_with_large_k(spark):
    df = spark.range(20_000).withColumn("key", F.lit(1))
    top_df = ranking.top_k_per_key(df, ["key"], [descending("id")], 1500, "rank")
    assert_rows(top_df, *[(20_000 - rank, 1, rank) for rank in range(1, 1501)])


def test_max_rank_key_is_first_row_in_descending_order(spark):
    df = make_df(spark, "a int, b int", [(5, 9), (None, 1), (None, None), (None, 7)])
    max_df = df.agg(F.max(rank_key("a", "b")).alias("top"))
    assert_rows(max_df.select("top.a", "top.b"), (None, None))


def test_sorts_descending_by_column_position(spark):
    df = make_df(
        spark, "name string, n int", [("b", 1), ("a", 1), ("c", None), ("d", 2)]
    )
    assert rows(ranking.sort_descending(df, 2)) == [
        ("c", None),
        ("d", 2),
        ("a", 1),
        ("b", 1),
    ]


@pytest.mark.parametrize(
    ("matched", "highest"), [([999, 5], 999), ([5, 7], 7), ([-1], None)]
)
def test_finds_max_matching_value_at_any_rank(spark, any_size, matched, highest):
    df = spark.range(1000).withColumn("value", F.col("id"))
    keys_df = make_df(spark, "id bigint", [(key,) for key in matched])
    max_value = ranking.max_with_match(df, keys_df, ["id"], "value")
    assert_rows(spark.range(1).select(max_value), (highest,))
