"""Tests that sketches meet their error bounds on inputs large enough to force approximation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import sketches
from tests.support import assert_rows, make_df, rows, settings


@pytest.mark.parametrize("identity", [("id",), ("id", "half")])
def test_distinct_estimate(spark, identity):
    df = spark.range(600_000).select((F.col("id") % 200_000).alias("id"))
    df = df.withColumn("half", F.when(F.col("id") % 2 == 0, 1))
    estimate = df.agg(sketches.distinct_estimate(*identity, error=0.01)).first()[0]
    assert estimate == pytest.approx(200_000, rel=0.03)


@pytest.mark.parametrize("sketches_per_merge", [3, 256])
def test_finds_frequent_values_in_long_tailed_data(
    spark, monkeypatch, sketches_per_merge
):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", sketches_per_merge)
    num_rows, bucket = 500_000, F.col("id") % 10_000
    name = (
        F.when(bucket < 3000, "hot")
        .when(bucket < 3100, "at the share")
        .when(bucket < 3189, "just too rare")
        .when((bucket < 4189) & (F.col("id") < 50_000), "only at the start")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(0, num_rows, 1, 8).select(name.alias("name"))
    actual = dict(rows(sketches.frequent_values(df, "name", 0.01, 0.001, "n")))
    expected = {"hot": 150_000, "at the share": 5000, "only at the start": 5000}
    assert actual == pytest.approx(expected, abs=0.001 * num_rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_frequent_values_includes_all_values_at_threshold(spark, ansi):
    df = spark.range(300).select((F.col("id") % 100).alias("name"))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        frequent_df = sketches.frequent_values(df, "name", 0.01, 0.001, "n")
        assert_rows(frequent_df, *[(name, 3) for name in range(100)])


def test_quantiles_of_large_group_preserve_64_bit_precision(spark):
    start, num_rows = 2**60 + 1, 400_000
    odd_numbers = spark.range(start, start + 2 * num_rows, 2, 8)
    quantiles = {"low": 0.1, "high": 0.9}
    count, *estimates = sketches.estimate_quantiles(
        odd_numbers, [], "id", quantiles, "n"
    ).first()
    assert count == num_rows
    for estimate, quantile in zip(estimates, quantiles.values()):
        assert estimate % 2 == 1
        assert (estimate - start) / 2 / num_rows == pytest.approx(quantile, abs=0.01)


def test_error_bounds_hold_with_sort_based_aggregation_fallback(spark):
    num_groups, group_size = 200, 3000
    df = spark.range(0, num_groups * group_size, 1, 4).select(
        (F.col("id") % num_groups).alias("key"),
        F.floor(F.col("id") / num_groups).alias("value"),
    )
    with settings(
        spark, {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16"}
    ):
        medians = rows(
            sketches.estimate_quantiles(df, ["key"], "value", {"middle": 0.5}, "n")
        )
        counts = rows(
            df.groupBy("key").agg(sketches.distinct_estimate("value", error=0.012))
        )
    assert len(medians) == len(counts) == num_groups
    assert all(
        n == group_size and abs(median - group_size / 2) <= 0.01 * group_size
        for _, n, median in medians
    )
    assert all(count == pytest.approx(group_size, rel=0.05) for _, count in counts)


def test_quantiles_of_doubles_ignore_null_and_nan(spark):
    df = make_df(spark, "v double", [(0.5,), (1.5,), (2.5,), (None,), (float("nan"),)])
    assert_rows(
        sketches.estimate_quantiles(df, [], "v", {"middle": 0.5}, "n"), (3, 1.5)
    )


@pytest.mark.parametrize("error", [0.0007, 0, float("nan")])
def test_rejects_unsupported_error_bound(error):
    with pytest.raises(ValueError, match="count exactly"):
        sketches.distinct_sketch("id", error=error)


def test_distinct_estimate_is_accurate_at_minimum_supported_error(spark):
    estimate = sketches.distinct_estimate("id", error=sketches.LEAST_DISTINCT_ERROR)
    assert spark.range(10**6).agg(estimate).first()[0] == pytest.approx(
        10**6, rel=0.003
    )
