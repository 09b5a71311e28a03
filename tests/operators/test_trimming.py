"""Tests for trimmed means against a reference that removes outliers iteratively."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tallyworks.operators import trimming
from tests.support import assert_rows, make_df


def expected_trimmed_mean(values, factor):
    retained = positive_values = [
        value for value in values if value is not None and value > 0
    ]
    iterations = 0
    while True:
        threshold = Fraction(str(factor)) * Fraction(sum(retained), len(retained))
        if max(retained) <= threshold:
            return (
                len(retained),
                len(positive_values) - len(retained),
                sum(retained) / len(retained),
                iterations,
            )
        retained, iterations = [
            value for value in retained if value <= threshold
        ], iterations + 1


def assert_trimmed_means(spark, groups, factor=2):
    values = [(name, value) for name, group in groups.items() for value in group]
    trimmed = trimming.trimmed_means(
        make_df(spark, "g string, v bigint", values), ["g"], "v", factor
    )
    assert_rows(
        trimmed,
        *[
            (name, *expected_trimmed_mean(group, factor))
            for name, group in groups.items()
        ],
    )


def skewed_groups(count):
    rng = random.Random(3)
    return {
        name: [None, 0, -4, *(int(rng.paretovariate(0.9) * 3) for _ in range(40))]
        for name in [None, "", *map(str, range(count))]
    }


@pytest.mark.parametrize("factor", [2, 1.1, 1])
def test_skewed_groups(spark, factor):
    assert_trimmed_means(spark, skewed_groups(30), factor)


def test_trims_across_multiple_passes(spark, any_size, monkeypatch):
    monkeypatch.setattr(trimming, "VALUES_PER_PASS", 5)
    assert_trimmed_means(spark, skewed_groups(6))


def test_retains_value_exactly_at_threshold(spark):
    large = 2**60
    assert_trimmed_means(
        spark,
        {
            "at": [1, 1, 4],
            "big": [large, large, 4 * large],
            "over": [large, large, 4 * large + 1],
        },
    )


def test_converges_after_hundreds_of_single_outlier_iterations(spark):
    values = [1, 1]
    for size in range(3, 400):
        values.append(2 * sum(values) // (size - 2) + 1)
    assert expected_trimmed_mean(values, 2)[3] > 300
    assert_trimmed_means(spark, {"slow": values})


def test_rejects_factor_below_one(spark):
    with pytest.raises(ValueError, match="below 1"):
        trimming.trimmed_means(spark.range(3), [], "id", 0.5)
