"""Tests for filter predicates."""

from __future__ import annotations

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import predicates
from tests.support import assert_rows, make_df


@pytest.mark.parametrize(
    "pattern", ["", "%", "_", "a%b", "%ab_%", r"%\%a", r"a\_b%", r"%\\a%"]
)
def test_matches_pattern_is_equivalent_to_like(spark, pattern):
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product("ab%_\\", repeat=length)
    ]
    df = make_df(spark, "text string", [(text,) for text in [*strings, None]])
    expected = df.filter(F.col("text").like(pattern)).collect()
    assert expected
    assert_rows(df.filter(predicates.matches_pattern("text", pattern)), *expected)


def test_infinity_is_a_number_but_not_finite(spark):
    df = make_df(
        spark, "x double", [(x,) for x in (1.5, math.inf, -math.inf, math.nan, None)]
    )
    assert_rows(df.filter(predicates.is_number("x")), (1.5,), (math.inf,), (-math.inf,))
    assert_rows(df.filter(predicates.is_finite("x")), (1.5,))


def test_equals_ignoring_case_is_unicode_aware_and_accent_sensitive(spark):
    df = make_df(
        spark, "text string", [("ÉCRAN",), ("écran",), ("ecran",), ("écran ",)]
    )
    assert_rows(
        df.filter(predicates.equals_ignoring_case("text", "Écran")),
        ("ÉCRAN",),
        ("écran",),
    )
