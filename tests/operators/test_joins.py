"""Tests that skew-aware joins match native Spark joins and split hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import joins
from tallyworks.operators.groups import with_group_means
from tallyworks.operators.joins import (
    join_children,
    join_lookup,
    semi_join,
    with_match_flag,
)
from tallyworks.operators.pairs import generate_item_pairs
from tallyworks.operators.skew import (
    SALT_COLUMN,
    ROW_HASH_COLUMN,
    salt_hot_keys,
    with_row_hash,
)
from tallyworks.plans import customers
from tests.support import (
    assert_rows,
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows,
    settings,
    table,
)

ROW_COUNT = 30_000


@pytest.fixture
def sides(spark):
    keys = [*[1] * 40, *[None] * 20, *[99] * 20, *range(2, 12)]
    fact_df = make_df(
        spark, "key int, serial int", [(key, i % 30) for i, key in enumerate(keys)]
    )
    lookup_rows = [
        (1, "hot"),
        (1, "twice"),
        (2, "cold"),
        (None, "null"),
        (50, "unused"),
    ]
    return fact_df, make_df(spark, "key bigint, name string", lookup_rows)


@pytest.fixture
def skewed(spark, tmp_path):
    """Yield a Parquet table in which a third of the rows are exact duplicates of one row."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    spark.range(0, ROW_COUNT, 1, 7).select(key.alias("key")).write.parquet(
        str(tmp_path / "skewed")
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with settings(spark, no_aqe_conf):
        yield spark.read.parquet(str(tmp_path / "skewed"))


def assert_balanced(df, total=ROW_COUNT):
    """Assert the row count, and that every partition is under two thirds of the hot key's size."""
    partition_sizes = [
        size for _, size in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == total
    assert max(partition_sizes) < ROW_COUNT * 2 / 9


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_native_join(sides, no_broadcast, how, nulls_match):
    fact_df, lookup_df = sides
    condition = (
        fact_df.key.eqNullSafe(lookup_df.key)
        if nulls_match
        else fact_df.key == lookup_df.key
    )
    expected_df = fact_df.join(lookup_df, condition, how).drop(lookup_df.key)
    salted_df = join_lookup(fact_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert salted_df.dtypes == expected_df.dtypes
    assert_same_rows(rows(salted_df), rows(expected_df))


def test_rejects_join_types_incompatible_with_salting(sides):
    with pytest.raises(ValueError, match="full"):
        join_lookup(*sides, ["key"], "full")


def test_join_children_matches_left_join(sides, any_size):
    child_df, parent_df = sides
    assert_same_rows(
        rows(join_children(parent_df, child_df, ["key"])),
        rows(parent_df.join(child_df, "key", "left")),
    )


def test_semi_join_does_not_duplicate_rows(sides, any_size):
    fact_df, lookup_df = sides
    assert_rows(
        semi_join(lookup_df, fact_df, ["key"]), (1, "hot"), (1, "twice"), (2, "cold")
    )


def test_match_flag_is_false_for_null_and_unmatched_keys(sides, any_size):
    fact_df, lookup_df = sides
    flagged_df = with_match_flag(
        fact_df, lookup_df.select("key").distinct(), ["key"], "known"
    )
    assert_rows(flagged_df, *[(*row, row[0] in (1, 2)) for row in rows(fact_df)])


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_before_shuffle(spark, sides, how):
    small_df = sides[0]
    large_df = spark.range(2_000_000).filter("id != 99").toDF("key")
    joined_df = join_lookup(small_df, large_df, ["key"], how)
    assert_same_rows(rows(joined_df), rows(small_df.join(large_df, "key", how)))
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        join_lookup(small_df, large_df, ["key"], how)
    )


def test_group_means_match_window_average_for_large_and_small_groups(
    sides, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "_MOST_LARGE_GROUPS", 3)
    fact_df = sides[0]
    expected_df = fact_df.withColumn(
        "mean", F.expr("avg(serial) OVER (PARTITION BY key)")
    )
    assert_same_rows(
        rows(with_group_means(fact_df, ["key"], {"mean": "serial"})), rows(expected_df)
    )


def test_selective_lookup_join_matches_native_join(sides, no_broadcast):
    df, lookup_df = sides
    assert_same_rows(
        rows(joins.join_selective_lookup(df, lookup_df, ["key"])),
        rows(df.join(lookup_df, "key")),
    )


def test_join_lookup_splits_hot_key(spark, skewed, no_broadcast):
    assert_balanced(join_lookup(skewed, spark.range(ROW_COUNT).toDF("key"), ["key"]))


def test_join_children_splits_hot_parent_key(spark, skewed, no_broadcast):
    joined_df = join_children(spark.range(ROW_COUNT).toDF("key"), skewed, ["key"])
    assert_balanced(joined_df, total=ROW_COUNT + ROW_COUNT // 3 - 1)


def test_with_group_means_splits_hot_key(skewed, no_broadcast):
    means_df = with_group_means(skewed, ["key"], {"mean": "key"})
    assert_balanced(means_df.filter(F.col("mean") >= F.col("key")))


@pytest.mark.parametrize(
    "report",
    [
        customers.customers_with_orders,
        customers.orders_of_named_customers,
        customers.named_customers_with_any_orders,
    ],
)
def test_sorted_report_splits_hot_customer_key(spark, skewed, no_broadcast, report):
    null_fields = (
        table(spark, "online_orders", "order_id")["online_orders"]
        .drop("cust_id")
        .schema
    )
    orders_df = skewed.select(
        F.col("key").alias("cust_id"),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in null_fields),
    )
    customer_columns = {
        name: F.lit("Jill") for name in ("first_name", "last_name", "city")
    }
    customers_df = skewed.distinct().toDF("id").withColumns(customer_columns)
    assert_balanced(
        report(spark, {"online_orders": orders_df, "shop_customers": customers_df})
    )


def test_salting_adds_few_lookup_rows(spark, skewed):
    _, lookup_df, _ = salt_hot_keys(skewed, spark.range(ROW_COUNT).toDF("key"), ["key"])
    assert ROW_COUNT < lookup_df.count() < ROW_COUNT * 1.15


def test_uniform_keys_are_not_salted(spark):
    keys_df = spark.range(ROW_COUNT).toDF("key")
    for df in salt_hot_keys(keys_df, keys_df, ["key"])[:2]:
        assert_rows(df.groupBy(SALT_COLUMN).count(), (0, ROW_COUNT))


def test_row_hash_varies_across_duplicates_and_is_independent_of_file_splits(
    spark, skewed
):
    def collect_row_hashes():
        return sorted(
            rows(with_row_hash(skewed).filter("key = 0").select(ROW_HASH_COLUMN))
        )

    baseline_hashes = collect_row_hashes()
    assert len(set(baseline_hashes)) >= ROW_COUNT / 12
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert collect_row_hashes() == baseline_hashes


def test_generates_each_item_pair_once(spark):
    items = make_df(spark, "name string", [(name,) for name in [*"abcdefg", None]])
    expected = [(a, b) for a in "abcdefg" for b in "abcdefg" if a < b]
    assert_rows(
        generate_item_pairs(items, "name").select("a.name", "b.name"), *expected
    )
    with pytest.raises(Exception, match="over 7 items to pair"):
        generate_item_pairs(items, "name", max_items=7).collect()
