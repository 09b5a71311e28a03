"""Tests for additive models against least squares on the full design matrix."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyworks.operators import equations, regression
from tests.support import assert_rows, make_df, least_squares, rows, list_scratch_tables

SAMPLE_SCHEMA = "id int, a string, b string, x double, y double"


def random_sample(size, a_levels, b_levels):
    rng = random.Random(4)
    return [
        (rng.choice(a_levels), rng.choice(b_levels), rng.random(), rng.gauss(50, 9))
        for _ in range(size)
    ]


SAMPLES = {
    "null and empty categories": random_sample(
        80, [None, "", "a", "b=c"], [None, "", "c"]
    ),
    "one row": [("a", "b", 1.0, 5.0)],
    "a constant number": [
        (a, b, 0.1, y) for a, b, _, y in random_sample(30, "pq", "rst")
    ],
    "a constant target": [
        (a, b, x, 0.1) for a, b, x, _ in random_sample(30, "pq", "rst")
    ],
    "a zero target": [(a, b, x, 0.0) for a, b, x, _ in random_sample(9, "pq", "rst")],
    "inputs that repeat each other": [
        (a, a, float(ord(a)), y) for a, _, _, y in random_sample(30, "pqr", "s")
    ],
    "a number that the categories almost determine": [
        (a, b, -719_162.0 if a == "p" else 15_000.0 + round(x), y)
        for a, b, x, y in random_sample(40, "pqrstuvwxyz", "abcdefghijklmno")
    ],
    "more unknowns than rows": random_sample(12, "abcdefghijkl", "mnopqrstuvwx"),
    "a long chain of categories": [
        (str(i // 4), str((i + 2) // 4), x, y)
        for i, (_, _, x, y) in enumerate(random_sample(600, "a", "b"))
    ],
    "a number far from zero": [
        (a, b, 1e9 + x, y) for a, b, x, y in random_sample(60, "pq", "rst")
    ],
}


def assert_matches_least_squares(spark, sample):
    df = make_df(spark, SAMPLE_SCHEMA, [(i, *row) for i, row in enumerate(sample)])
    predicted = regression.fit_additive_model(df, "y", ["a", "b"], ["x"]).predict(
        df, "fit"
    )
    a, b, x, y = zip(*sample)
    fitted = [fit for _, fit in sorted(rows(predicted.select("id", "fit")))]
    np.testing.assert_allclose(
        fitted, least_squares(y, [a, b], [x]), rtol=1e-7, atol=1e-9
    )


@pytest.mark.parametrize(
    "name", ["null and empty categories", "inputs that repeat each other"]
)
def test_uses_distributed_solver_above_collect_limit(spark, monkeypatch, name):
    monkeypatch.setattr(equations, "MAX_COLLECTED_ENTRIES", 0)
    monkeypatch.setattr(equations, "_InMemory", None)
    tables_before = list_scratch_tables(spark)
    assert_matches_least_squares(spark, SAMPLES[name])
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_single_categorical_feature_predicts_group_means(spark):
    df = make_df(spark, "a string, y int", [("p", 1), ("p", 2), (None, 7)])
    predicted = regression.fit_additive_model(df, "y", ["a"]).predict(df, "fit")
    assert_rows(predicted, ("p", 1, 1.5), ("p", 2, 1.5), (None, 7, 7.0))


def test_handles_collinear_numeric_features(spark):
    sample = [(i, "pq"[i % 2], i % 7, i % 7 + 22, float(i * i)) for i in range(20)]
    df = make_df(spark, "id int, a string, u int, v int, y double", sample)
    predicted = regression.fit_additive_model(df, "y", ["a"], ["u", "v"]).predict(
        df, "fit"
    )
    _, a, u, _, y = zip(*sample)
    fitted = [row[-1] for row in sorted(rows(predicted))]
    np.testing.assert_allclose(fitted, least_squares(y, [a], [u]))


def test_unseen_categories_and_missing_numeric_values_use_mean_effect(spark):
    complete_rows = [
        ("p", 0.0, 10.0),
        ("p", 2.0, 12.0),
        ("q", 0.0, 20.0),
        ("q", 2.0, 22.0),
    ]
    train_df = make_df(
        spark, "a string, x double, y double", [*complete_rows, ("p", None, 99.0)]
    )
    model = regression.fit_additive_model(train_df, "y", ["a"], ["x"])
    test_df = make_df(
        spark, "a string, x double", [("new", 3.0), ("q", None), (None, float("nan"))]
    )
    assert_rows(model.predict(test_df, "fit").select("fit"), (18.0,), (21.0,), (16.0,))
