"""Room count and review score queries over hotel stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null, is_finite
from tallyworks.operators.counting import count_by
from tallyworks.operators.groups import with_group_aggregates, with_group_means
from tallyworks.operators.ranking import sort_ascending
from tallyworks.operators.sizing import prepare_for_reuse
from tallyworks.sources.tables import Tables, read_table

DEFAULT_HOTEL = "Hotel Arena"

_MARKET_KEY = ("city", "property_type")
_ROOM_COLUMNS = ("bathrooms", "bedrooms")
_ROOM_MEAN_COLUMNS = {f"avg_{column}": column for column in _ROOM_COLUMNS}


def room_means(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return mean bathroom and bedroom counts, grouped and sorted by city and property type."""
    stays = read_table(spark, tables, "hotel_stays", *_MARKET_KEY, *_ROOM_COLUMNS)
    means = (F.avg(column).alias(name) for name, column in _ROOM_MEAN_COLUMNS.items())
    return sort_ascending(stays.groupBy(*_MARKET_KEY).agg(*means), *_MARKET_KEY)


def room_means_windowed(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the same result as ``room_means`` using window aggregates and ``distinct``.

    Stays are pre-aggregated by market and room counts before the window is applied. Otherwise, all
    stays in the largest market would be shuffled to a single task.
    """
    stays = read_table(spark, tables, "hotel_stays", *_MARKET_KEY, *_ROOM_COLUMNS)
    stay_counts = count_by(stays, stays.columns, "stays")
    market_window = Window.partitionBy(*_MARKET_KEY)

    def weighted_mean(column: str) -> Column:
        weight = F.when(all_not_null(column), F.col("stays").cast("double"))
        return F.sum(F.col(column) * weight).over(market_window) / F.sum(weight).over(
            market_window
        )

    means = (
        weighted_mean(column).alias(name) for name, column in _ROOM_MEAN_COLUMNS.items()
    )
    return sort_ascending(
        stay_counts.select(*_MARKET_KEY, *means).distinct(), *_MARKET_KEY
    )


ROOM_MEANS_SQL = """
SELECT city, property_type, avg(bathrooms) AS avg_bathrooms, avg(bedrooms) AS avg_bedrooms
FROM hotel_stays GROUP BY ALL
"""


def stays_vs_room_means(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each stay's room counts with the means for its city and property type."""
    stays = read_table(
        spark, tables, "hotel_stays", "hotel_name", *_MARKET_KEY, *_ROOM_COLUMNS
    )
    return with_group_means(stays, _MARKET_KEY, _ROOM_MEAN_COLUMNS)


STAYS_VS_ROOM_MEANS_SQL = """
SELECT hotel_name, city, property_type, bathrooms, bedrooms,
       avg(bathrooms) OVER market AS avg_bathrooms, avg(bedrooms) OVER market AS avg_bedrooms
FROM hotel_stays WINDOW market AS (PARTITION BY city, property_type)
"""


def review_score_histogram(
    spark: SparkSession, tables: Tables, *, hotel: str = DEFAULT_HOTEL
) -> DataFrame:
    """Count a hotel's reviews by score. Unscored reviews appear as a null score with count 0."""
    stays = read_table(spark, tables, "hotel_stays", "hotel_name", "reviewer_score")
    reviews = stays.filter(F.col("hotel_name") == hotel)
    return count_by(reviews, reviews.columns, "review_count", counted="reviewer_score")


REVIEW_SCORE_HISTOGRAM_SQL = """
SELECT hotel_name, reviewer_score, count(reviewer_score) AS review_count
FROM hotel_stays WHERE hotel_name = 'Hotel Arena' GROUP BY ALL
"""


def low_score_reviews(
    spark: SparkSession,
    tables: Tables,
    *,
    hotel: str = DEFAULT_HOTEL,
    max_score: float = 9.5,
) -> DataFrame:
    """Return the date and text of a hotel's reviews with a score of at most ``max_score``."""
    columns = ("review_date", "review_text")
    stays = read_table(
        spark, tables, "hotel_stays", "hotel_name", "reviewer_score", *columns
    )
    condition = (F.col("hotel_name") == hotel) & (F.col("reviewer_score") <= max_score)
    return stays.filter(condition).select(*columns)


LOW_SCORE_REVIEWS_SQL = """
SELECT review_date, review_text FROM hotel_stays
WHERE hotel_name = 'Hotel Arena' AND reviewer_score <= 9.5
"""


def hotel_scores_vs_city_mean(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each hotel's mean score with the city mean, which weights every review equally."""
    per_hotel = (
        read_table(spark, tables, "hotel_stays", "city", "hotel_name", "reviewer_score")
        .filter(all_not_null("hotel_name") & is_finite("reviewer_score"))
        .groupBy("city", "hotel_name")
        .agg(
            F.count("*").alias("review_count"), F.sum("reviewer_score").alias("points")
        )
    )
    city_mean = (F.sum("points") / F.sum("review_count")).alias("city_avg_score")
    return with_group_aggregates(
        prepare_for_reuse(per_hotel), ["city"], city_mean
    ).select(
        "city",
        "hotel_name",
        "review_count",
        (F.col("points") / F.col("review_count")).alias("avg_score"),
        "city_avg_score",
    )


HOTEL_SCORES_VS_CITY_MEAN_SQL = """
SELECT city, hotel_name, count(*) AS review_count, avg(reviewer_score) AS avg_score,
       any_value(city_mean) AS city_avg_score
FROM (SELECT *, avg(reviewer_score) OVER (PARTITION BY city) AS city_mean
      FROM hotel_stays WHERE hotel_name IS NOT NULL AND isfinite(reviewer_score))
GROUP BY ALL
"""
