"""Test approximate reports against exact results, and models against ordinary least squares."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.plans import charts, pay, popularity, shipments, users
from tests.support import (
    assert_rows,
    assert_same_rows,
    assert_user_estimates,
    least_squares,
    rows,
    connect_duckdb,
    table,
)


@pytest.fixture(params=["larger_tables", "dirty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_approx_monthly_unique_users(spark, folder):
    sql = """SELECT client_id, month(time_id), count(*), count(DISTINCT user_id)
             FROM app_events GROUP BY ALL"""
    assert_user_estimates(
        users.approx_monthly_unique_users(spark, folder), fetch_sql_rows(folder, sql)
    )


def test_approx_monthly_shipments(spark, folder):
    estimates = rows(shipments.approx_monthly_shipments(spark, folder))
    sql = "SELECT strftime(shipment_date, '%Y-%m'), count(*) FROM online_orders GROUP BY ALL"
    assert_same_rows([row[:2] for row in estimates], fetch_sql_rows(folder, sql))
    exact = dict(fetch_sql_rows(folder, shipments.MONTHLY_SHIPMENTS_SQL))
    for month, _, estimate in estimates:
        assert estimate == pytest.approx(exact[month], rel=0.05, abs=2)


def test_approx_frequent_artists(spark, folder):
    estimates = dict(rows(charts.approx_frequent_artists(spark, folder)))
    exact = dict(fetch_sql_rows(folder, charts.ARTIST_APPEARANCES_SQL))
    del exact[None]
    total = sum(exact.values())
    assert {artist for artist, count in exact.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for artist, estimate in estimates.items():
        assert exact[artist] >= 0.009 * total
        assert abs(estimate - exact[artist]) <= 0.001 * total


def test_approx_salary_bands(spark, folder):
    sql = """SELECT department, list_sort(list(salary)) FROM workers
             WHERE salary IS NOT NULL GROUP BY ALL"""
    salaries = dict(fetch_sql_rows(folder, sql))
    bands = rows(pay.approx_salary_bands(spark, folder))
    assert_same_rows(
        [row[:2] for row in bands], [(name, len(salaries[name])) for name in salaries]
    )
    for department, n, *quantiles in bands:
        assert quantiles == sorted(quantiles)
        for quantile, q in zip(quantiles, (0.1, 0.5, 0.9)):
            assert quantile in salaries[department]
            assert bisect_right(salaries[department], quantile) >= (q - 0.01) * n - 1
            assert bisect_left(salaries[department], quantile) <= (q + 0.01) * n + 1


def test_expected_salary_model_matches_least_squares(spark, folder):
    sql = """SELECT worker_id, salary, department, location, joining_date - DATE '2014-01-01'
             FROM workers WHERE salary IS NOT NULL AND joining_date IS NOT NULL ORDER BY 1"""
    ids, salaries, departments, locations, days = zip(*fetch_sql_rows(folder, sql))
    result = sorted(rows(pay.expected_salary_model(spark, folder)))
    assert [row[:2] for row in result] == list(zip(ids, salaries))
    fitted = least_squares(salaries, [departments, locations], [days])
    np.testing.assert_allclose([row[2] for row in result], fitted, rtol=1e-8, atol=1e-4)


def test_popularity_prediction_matches_least_squares(spark, folder):
    result = rows(popularity.popularity_prediction(spark, folder))
    sql = "SELECT employee_id, age, years_experience, familiarity, popularity FROM survey_responses"
    assert_same_rows([row[:5] for row in result], fetch_sql_rows(folder, sql))
    assert np.isfinite([row[5] for row in result]).all()
    assert len({(*row[1:4], row[5]) for row in result}) == len(
        {row[1:4] for row in result}
    )

    complete_rows = [row for row in result if None not in row[1:]]
    _, ages, years, familiarity, scores, predicted = zip(*complete_rows)
    np.testing.assert_allclose(
        predicted, least_squares(scores, [familiarity], [ages, years])
    )


def test_popularity_prediction_generalizes_to_holdout_set(spark, larger_tables):
    responses_df = spark.read.parquet(f"{larger_tables}/survey_responses.parquet")
    is_holdout = F.col("employee_id") % 4 == 0
    # Store the holdout labels in employee_id, which the model does not use as a feature.
    masked_df = responses_df.withColumns(
        {
            "employee_id": F.when(is_holdout, F.col("popularity")),
            "popularity": F.when(~is_holdout, F.col("popularity")),
        }
    )
    predictions_df = popularity.popularity_prediction(
        spark, {"survey_responses": masked_df}
    )
    residual = F.col("predicted_popularity") - F.col("employee_id")
    mse, variance = predictions_df.agg(
        F.avg(residual**2), F.var_pop("employee_id")
    ).first()
    assert mse < 0.6 * variance


@pytest.mark.parametrize(
    ("scores", "predictions"),
    [
        ([10, 30], [10.0, 20.0]),
        ([None, 30], [30.0, 30.0]),
        ([None, None], [None, None]),
    ],
)
def test_popularity_prediction_uses_only_features_with_training_data(
    spark, scores, predictions
):
    tables = table(
        spark, "survey_responses", "age popularity", *zip([20, None], scores)
    )
    result_df = popularity.popularity_prediction(spark, tables)
    assert_rows(
        result_df.select("age", "predicted_popularity"), *zip([20, None], predictions)
    )


def test_popularity_prediction_uses_age_and_experience_when_familiarity_is_null(spark):
    labeled = [
        (age, years, 2 * age - years) for age in (20, 30, 50) for years in (1, 7)
    ]
    unlabeled = (40, 2, None)
    tables = table(
        spark,
        "survey_responses",
        "age years_experience popularity",
        *labeled,
        unlabeled,
    )
    result_df = popularity.popularity_prediction(spark, tables).select(
        "predicted_popularity"
    )
    assert_rows(result_df, *[(float(row[2]),) for row in labeled], (78.0,))


def test_popularity_prediction_trains_on_rows_with_missing_features(spark, folder):
    result = rows(popularity.popularity_prediction(spark, folder))
    training_rows = [row for row in result if None not in row[2:]]
    _, ages, years, familiarity, scores, predicted = map(np.array, zip(*training_rows))
    is_age_null = np.equal(ages, None)
    fitted = least_squares(scores, [familiarity], [years])
    assert is_age_null.any()
    np.testing.assert_allclose(predicted[is_age_null], fitted[is_age_null])
