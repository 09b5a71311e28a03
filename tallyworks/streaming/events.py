"""Streaming reports on the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import date_part, format_year_month
from tallyworks.functions.predicates import all_not_null, equals_ignoring_case
from tallyworks.operators.counting import distinct_rows
from tallyworks.operators.joins import join_lookup
from tallyworks.plans.events import DEFAULT_DEVICE, count_events_by_name
from tallyworks.plans.posts import HEART_REACTION, get_reacted_post_ids
from tallyworks.plans.users import VISIT_COLUMNS
from tallyworks.sources.tables import Tables, read_stream, read_all_columns
from tallyworks.streaming.memory import maintain_distinct_counts, build_range_filter
from tallyworks.streaming.results import (
    deduplicate_stream,
    append_batches,
    write_snapshots,
)
from tallyworks.streaming.runner import DEFAULT_TRIGGER, Pace, prepare_stream_folder


def stream_monthly_unique_users(
    spark: SparkSession,
    tables: Tables,
    *,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the count of distinct signed-in users per client and month of year.

    Each batch adds only the users not already in the stored state for its months.
    """
    events = read_stream(
        spark, tables, "app_events", VISIT_COLUMNS, pace.files_per_batch
    )
    return maintain_distinct_counts(
        events.withColumn("month", date_part("month", "time_id")),
        ["client_id", "month"],
        ["user_id"],
        "user_num",
        prepare_stream_folder(spark, work_dir, "stream_monthly_unique_users"),
        pace,
        periods={"month_number": F.col("month").cast("string")},
    )


STREAM_MONTHLY_UNIQUE_USERS_SQL = """
SELECT client_id, month(time_id) AS month, count(DISTINCT user_id) AS user_num
FROM app_events GROUP BY ALL
"""


def stream_daily_client_events(
    spark: SparkSession,
    tables: Tables,
    *,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the count of distinct event ids per client and event date.

    Counts and seen ids are partitioned by month, and each batch accesses only the months it contains.
    """
    columns = ("client_id", "time_id", "event_id")
    events = (
        read_stream(spark, tables, "app_events", columns, pace.files_per_batch)
        .filter(all_not_null("time_id"))
        .withColumn("event_date", F.col("time_id").cast("date"))
    )
    return maintain_distinct_counts(
        events,
        ["client_id", "event_date"],
        ["event_id"],
        "event_count",
        prepare_stream_folder(spark, work_dir, "stream_daily_client_events"),
        pace,
        periods={"year_month": format_year_month("event_date")},
    )


DAILY_CLIENT_EVENTS_SQL = """
SELECT client_id, time_id::DATE AS event_date, count(DISTINCT event_id) AS event_count
FROM app_events WHERE time_id IS NOT NULL GROUP BY ALL
"""


def stream_device_events(
    spark: SparkSession,
    tables: Tables,
    *,
    device: str = DEFAULT_DEVICE,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain counts per event name for ``device``, matched case-insensitively."""
    columns = ("event_name", "device")
    events = read_stream(spark, tables, "app_events", columns, pace.files_per_batch)
    counts = count_events_by_name(events, equals_ignoring_case("device", device))
    folder = prepare_stream_folder(
        spark, work_dir, "stream_device_events", device=device
    )
    return write_snapshots(counts, folder, pace)


def stream_posts_with_reaction(
    spark: SparkSession,
    tables: Tables,
    *,
    reaction: str = HEART_REACTION,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each post's distinct versions once, when it first receives the given reaction.

    State holds only post ids, and each batch scans only the posts within the range of its new
    ids. The posts table is assumed to be static.
    """
    posts = read_all_columns(spark, tables, "posts", "post_id")
    events = read_stream(
        spark, tables, "app_events", ("post_id", "reaction"), pace.files_per_batch
    )

    def get_post_versions(post_ids: DataFrame) -> DataFrame:
        posts_in_range = posts.filter(build_range_filter(post_ids, "post_id"))
        return distinct_rows(
            join_lookup(posts_in_range, post_ids, ["post_id"], "left_semi")
        )

    return append_batches(
        deduplicate_stream(get_reacted_post_ids(events, reaction)),
        get_post_versions,
        posts.schema,
        prepare_stream_folder(
            spark, work_dir, "stream_posts_with_reaction", reaction=reaction
        ),
        pace,
    )
