"""Programming language popularity scores from the employee survey.

Responses have no location, so it is looked up in ``workers``. Responses are not deduplicated by
employee, and those with no matching worker are excluded from per-location results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.ranking import sort_descending
from tallyworks.operators.regression import with_predictions
from tallyworks.plans.top_earners import read_titles
from tallyworks.sources.tables import Tables, read_table


def _join_workers_with_scores(
    spark: SparkSession, tables: Tables, how: str
) -> DataFrame:
    """Join workers to their responses, pre-aggregated per worker so the join is one-to-one."""
    responses = read_table(
        spark, tables, "survey_responses", "employee_id", "popularity"
    )
    workers = read_table(spark, tables, "workers", "worker_id", "location")
    per_worker = responses.groupBy(F.col("employee_id").alias("worker_id")).agg(
        F.count("*").alias("responses"),
        F.count("popularity").alias("scores"),
        F.sum(F.col("popularity").cast("double")).alias("points"),
    )
    return workers.join(per_worker, "worker_id", how)


def _mean_score() -> Column:
    return F.try_divide(F.sum("points"), F.sum("scores")).alias("avg_popularity")


def popularity_by_location(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the mean score for each location with responses, sorted descending."""
    respondents = _join_workers_with_scores(spark, tables, "inner")
    return sort_descending(
        respondents.groupBy("location").agg(_mean_score()), "avg_popularity"
    )


POPULARITY_BY_LOCATION_SQL = """
SELECT location, avg(popularity) AS avg_popularity
FROM workers JOIN survey_responses ON employee_id = worker_id GROUP BY ALL
"""


def popularity_all_locations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the mean score for every location, sorted descending with unscored locations first."""
    workers = _join_workers_with_scores(spark, tables, "left")
    return sort_descending(
        workers.groupBy("location").agg(_mean_score()), "avg_popularity"
    )


POPULARITY_ALL_LOCATIONS_SQL = """
SELECT location, avg(popularity) AS avg_popularity
FROM workers LEFT JOIN survey_responses ON employee_id = worker_id GROUP BY ALL
"""


def popularity_by_location_and_title(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the response count and mean score per location and title.

    A response is counted once for each distinct title the worker holds.
    """
    titles = read_titles(spark, tables).filter(all_not_null("worker_title")).distinct()
    return (
        _join_workers_with_scores(spark, tables, "inner")
        .join(titles, "worker_id")
        .groupBy("location", "worker_title")
        .agg(F.sum("responses").alias("response_count"), _mean_score())
    )


POPULARITY_BY_LOCATION_AND_TITLE_SQL = """
SELECT location, worker_title, count(*) AS response_count, avg(popularity) AS avg_popularity
FROM workers
JOIN survey_responses ON employee_id = worker_id
JOIN (SELECT DISTINCT worker_ref_id, worker_title FROM worker_titles) ON worker_ref_id = worker_id
WHERE worker_title IS NOT NULL GROUP BY ALL
"""


def popularity_prediction(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every response, scored or not, with a score predicted from the respondent's profile.

    The model is a least-squares regression with a fixed effect for familiarity and linear terms for
    age and experience. A response with missing features uses a model on the remaining features,
    trained on all scored responses that have them. Unseen familiarity levels get the mean effect.
    """
    numeric_features = ["age", "years_experience"]
    columns = ("employee_id", *numeric_features, "familiarity", "popularity")
    responses = read_table(spark, tables, "survey_responses", *columns)
    output_column = "predicted_popularity"
    return with_predictions(
        responses, "popularity", ["familiarity"], numeric_features, output_column
    )
