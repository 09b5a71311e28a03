"""User activity per client app. Periods are based on event time (``time_id``) as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import CALENDAR_DAY, MONTH_OF_YEAR
from tallyworks.functions.ordering import ascending, descending
from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.counting import (
    count_distinct_per_period,
    aggregate_per_period,
)
from tallyworks.operators.ranking import sort_ascending, top_row_per_key
from tallyworks.operators.sequences import monthly_retention
from tallyworks.operators.sketches import distinct_estimate
from tallyworks.sources.tables import Tables, read_table

VISIT_COLUMNS = ("client_id", "user_id", "time_id")

# The default relative standard error for approximate user counts.
USER_ESTIMATE_ERROR = 0.012


def monthly_unique_users(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count distinct signed-in users per client and month of year, sorted by both.

    The same month in different years is treated as one group.
    """
    events = read_table(spark, tables, "app_events", *VISIT_COLUMNS)
    counts = count_distinct_per_period(
        events, "time_id", MONTH_OF_YEAR, ["user_id"], "user_num", keys=["client_id"]
    )
    return sort_ascending(counts, "client_id", "month").select(
        "client_id", "user_num", "month"
    )


MONTHLY_UNIQUE_USERS_SQL = """
SELECT client_id, count(DISTINCT user_id) AS user_num, month(time_id) AS month
FROM app_events GROUP BY ALL
"""


def daily_unique_users(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count distinct signed-in users per client and date (as year, month and day columns)."""
    events = read_table(spark, tables, "app_events", *VISIT_COLUMNS)
    return count_distinct_per_period(
        events, "time_id", CALENDAR_DAY, ["user_id"], "user_num", keys=["client_id"]
    )


DAILY_UNIQUE_USERS_SQL = """
SELECT client_id, year(time_id) AS year, month(time_id) AS month, day(time_id) AS day,
       count(DISTINCT user_id) AS user_num
FROM app_events GROUP BY ALL
"""


def approx_monthly_unique_users(
    spark: SparkSession, tables: Tables, *, error: float = USER_ESTIMATE_ERROR
) -> DataFrame:
    """Count events and estimate distinct users per client and month of year.

    Avoids shuffling user ids. ``error`` is the estimate's relative standard error.
    """
    return aggregate_per_period(
        read_table(spark, tables, "app_events", *VISIT_COLUMNS),
        "time_id",
        MONTH_OF_YEAR,
        F.count("*").alias("row_count"),
        distinct_estimate("user_id", error=error).alias("user_estimate"),
        keys=["client_id"],
    )


def monthly_returning_users(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count active, new and returning users per client and month.

    Returning users are those who were also active in the previous month.
    """
    events = read_table(spark, tables, "app_events", *VISIT_COLUMNS).filter(
        all_not_null("client_id")
    )
    return monthly_retention(
        events, ["client_id"], "user_id", "time_id"
    ).withColumnsRenamed(
        {"active": "user_num", "new": "new_users", "returning": "returning_users"}
    )


MONTHLY_RETURNING_USERS_SQL = """
WITH histories AS (
    SELECT client_id, user_id, list(DISTINCT date_trunc('month', time_id)) AS months
    FROM app_events
    WHERE client_id IS NOT NULL AND user_id IS NOT NULL AND time_id IS NOT NULL GROUP BY ALL
)
SELECT client_id, strftime(active, '%Y-%m') AS year_month, count(*) AS user_num,
       count(*) FILTER (active = list_min(months)) AS new_users,
       count(*) FILTER (list_contains(months, active - INTERVAL 1 MONTH)) AS returning_users
FROM (SELECT *, unnest(months) AS active FROM histories) GROUP BY ALL
"""


def last_event_per_user(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest event for each signed-in user, breaking ties by highest event id."""
    columns = ("user_id", "event_id", "time_id", "event_name", "device")
    events = read_table(spark, tables, "app_events", *columns)
    sort_order = [
        descending("time_id"),
        descending("event_id"),
        ascending("event_name"),
        ascending("device"),
    ]
    return top_row_per_key(
        events.filter(all_not_null("user_id", "time_id")), ["user_id"], sort_order
    )


LAST_EVENT_PER_USER_SQL = """
SELECT DISTINCT ON (user_id) user_id, event_id, time_id, event_name, device
FROM app_events WHERE user_id IS NOT NULL AND time_id IS NOT NULL
ORDER BY user_id, time_id DESC, event_id DESC, event_name, device
"""
