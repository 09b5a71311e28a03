"""Reports on when each shared bike was last used. An unfinished trip has a null end time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.ranking import sort_descending
from tallyworks.sources.tables import Tables, read_table

BIKE_RETURN_COLUMNS = ("bike_number", "end_time")


def last_returns(trips: DataFrame) -> DataFrame:
    """Return each bike's latest end time as ``last_used``, from batch or streaming trips."""
    return trips.groupBy("bike_number").agg(F.max("end_time").alias("last_used"))


def last_use_per_bike(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each bike's latest return time in descending order, never-returned bikes first."""
    trips = read_table(spark, tables, "bike_trips", *BIKE_RETURN_COLUMNS)
    return sort_descending(last_returns(trips), "last_used")


LAST_USE_PER_BIKE_SQL = """
SELECT bike_number, max(end_time) AS last_used FROM bike_trips GROUP BY ALL
"""


def last_trip_per_bike(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each bike's latest trip end time, newest first. Unfinished trips count as latest."""
    trips = read_table(spark, tables, "bike_trips", *BIKE_RETURN_COLUMNS)
    # Only the ordering column is returned, so use an aggregate to avoid sorting the trips.
    latest = F.when(F.bool_and(all_not_null("end_time")), F.max("end_time"))
    return sort_descending(
        trips.groupBy("bike_number").agg(latest.alias("end_time")), "end_time"
    )


LAST_TRIP_PER_BIKE_SQL = """
SELECT DISTINCT ON (bike_number) bike_number, end_time
FROM bike_trips ORDER BY end_time DESC NULLS FIRST
"""


def idle_bikes(spark: SparkSession, tables: Tables, *, days: int = 7) -> DataFrame:
    """Find the bikes last returned more than ``days`` days before the fleet's latest return.

    Only finished trips with a non-null bike number count. A day is 24 hours, regardless of DST.
    """
    trips = read_table(spark, tables, "bike_trips", *BIKE_RETURN_COLUMNS)
    finished_trips = trips.filter(all_not_null(*BIKE_RETURN_COLUMNS))
    return (
        finished_trips.groupBy("bike_number")
        .agg(F.max("end_time").alias("last_used"), F.count("*").alias("trip_count"))
        .withColumn("fleet_last_used", finished_trips.agg(F.max("end_time")).scalar())
        .filter(F.col("last_used") < F.col("fleet_last_used") - timedelta(days=days))
        .select("bike_number", "last_used", "fleet_last_used", "trip_count")
    )


IDLE_BIKES_SQL = """
SELECT bike_number, max(end_time) AS last_used, max(max(end_time)) OVER () AS fleet_last_used,
       count(*) AS trip_count
FROM bike_trips WHERE bike_number IS NOT NULL AND end_time IS NOT NULL
GROUP BY bike_number QUALIFY last_used + INTERVAL 168 HOUR < fleet_last_used
"""
