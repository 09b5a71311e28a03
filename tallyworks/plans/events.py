"""App event queries by device. The log has one row per delivery, so counts include retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.predicates import equals_ignoring_case
from tallyworks.operators.counting import count_by
from tallyworks.operators.groups import with_group_aggregates
from tallyworks.operators.members import member_count, build_member_sets
from tallyworks.operators.ranking import sort_descending
from tallyworks.operators.sizing import prepare_for_reuse
from tallyworks.sources.tables import Tables, read_table

DEFAULT_DEVICE = "macbook pro"


def count_events_by_name(events: DataFrame, condition: Column) -> DataFrame:
    """Count matching events by name in a batch or streaming DataFrame. A null name has count 0."""
    return count_by(
        events.filter(condition), ["event_name"], "event_count", counted="event_name"
    )


def device_events_any_case(
    spark: SparkSession, tables: Tables, *, device: str = DEFAULT_DEVICE
) -> DataFrame:
    """Count events by name for ``device`` (case-insensitive match), most frequent first."""
    events = read_table(spark, tables, "app_events", "event_name", "device")
    counts = count_events_by_name(events, equals_ignoring_case("device", device))
    return sort_descending(counts, "event_count")


DEVICE_EVENTS_ANY_CASE_SQL = """
SELECT event_name, count(event_name) AS event_count
FROM app_events WHERE lower(device) = 'macbook pro' GROUP BY ALL
"""


def device_events_exact(
    spark: SparkSession, tables: Tables, *, device: str = DEFAULT_DEVICE
) -> DataFrame:
    """Count events by name for ``device`` (exact match), most frequent first."""
    events = read_table(spark, tables, "app_events", "event_name", "device")
    counts = count_events_by_name(events, F.col("device") == device)
    return sort_descending(counts.select("event_count", "event_name"), "event_count")


DEVICE_EVENTS_EXACT_SQL = """
SELECT count(event_name) AS event_count, event_name
FROM app_events WHERE device = 'macbook pro' GROUP BY ALL
"""


def client_device_mix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return event count, distinct user count and share of client traffic per client and device.

    Device names are normalized to lowercase.
    """
    events = read_table(spark, tables, "app_events", "client_id", "device", "user_id")
    keys = ["client_id", F.lower("device").alias("device")]
    per_device = (
        build_member_sets(events, keys, "user_id", F.count("*").alias("events"))
        .groupBy("client_id", "device")
        .agg(F.sum("events").alias("event_count"), member_count().alias("user_num"))
    )
    client_total = F.sum("event_count").alias("traffic")
    return (
        with_group_aggregates(
            prepare_for_reuse(per_device), ["client_id"], client_total
        )
        .withColumn("event_share", F.col("event_count") / F.col("traffic"))
        .drop("traffic")
    )


CLIENT_DEVICE_MIX_SQL = """
SELECT *, event_count / sum(event_count) OVER (PARTITION BY client_id) AS event_share
FROM (SELECT client_id, lower(device) AS device, count(*) AS event_count,
             count(DISTINCT user_id) AS user_num
      FROM app_events GROUP BY ALL)
"""


def distinct_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate the log, returning each event's earliest ``received_at`` and delivery count.

    Rows are duplicates if they match on every column except ``received_at``. The event id alone
    is not a unique key, as some ids were reused for different events.
    """
    deliveries = read_table(spark, tables, "app_events")
    dedup_keys = [column for column in deliveries.columns if column != "received_at"]
    return deliveries.groupBy(*dedup_keys).agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("copies")
    )


DISTINCT_EVENTS_SQL = """
SELECT event_id, client_id, user_id, event_name, device, time_id, post_id, reaction,
       min(received_at) AS received_at, count(*) AS copies
FROM app_events GROUP BY ALL
"""
