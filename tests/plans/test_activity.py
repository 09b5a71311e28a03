"""Example-based tests for the event, post, chart, bike and hotel reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tallyworks.plans import bikes, charts, events, hotels, posts, users
from tests.support import assert_rows, make_df, rows, table


def test_monthly_unique_users_ignores_year_and_excludes_null_users(spark):
    tables = table(
        spark,
        "app_events",
        "client_id user_id time_id",
        ("a", 1, datetime(2021, 1, 5)),
        ("a", 1, datetime(2022, 1, 9)),
        ("a", None, datetime(2022, 1, 9)),
        ("a", None, None),
    )
    assert rows(users.monthly_unique_users(spark, tables)) == [
        ("a", 1, 1),
        ("a", 0, None),
    ]
    assert_rows(
        users.approx_monthly_unique_users(spark, tables),
        ("a", 1, 3, 1),
        ("a", None, 1, 0),
    )


def test_reactivated_user_is_neither_new_nor_returning(spark):
    months = [datetime(2021, 12, 31), datetime(2022, 1, 1), datetime(2022, 3, 1)]
    visits = [("a", 1, month) for month in months] + [("b", 1, months[1])]
    assert_rows(
        users.monthly_returning_users(
            spark, table(spark, "app_events", "client_id user_id time_id", *visits)
        ),
        ("a", "2021-12", 1, 1, 0),
        ("a", "2022-01", 1, 0, 1),
        ("a", "2022-03", 1, 0, 0),
        ("b", "2022-01", 1, 1, 0),
    )


def test_only_exact_device_report_is_case_sensitive(spark):
    tables = table(
        spark,
        "app_events",
        "event_name device",
        *[
            ("view", "laptop"),
            ("view", "Laptop"),
            ("view", "laptop "),
            (None, "laptop"),
        ],
    )
    case_insensitive_df = events.device_events_any_case(spark, tables, device="LAPTOP")
    assert rows(case_insensitive_df) == [("view", 2), (None, 0)]
    exact_df = events.device_events_exact(spark, tables, device="laptop")
    assert rows(exact_df) == [(1, "view"), (0, None)]


def test_deduplicates_retries_but_keeps_distinct_events_with_same_id(spark):
    earlier = datetime(2022, 1, 1)
    later = datetime(2022, 1, 2)
    tables = table(
        spark,
        "app_events",
        "event_id event_name received_at",
        *[(1, None, later), (1, None, earlier), (1, None, earlier), (1, "view", later)],
    )
    deduplicated_df = events.distinct_events(spark, tables).select(
        "event_name", "received_at", "copies"
    )
    assert_rows(deduplicated_df, (None, earlier, 3), ("view", later, 1))


@pytest.mark.parametrize(
    "report", [posts.posts_with_reaction, posts.posts_with_reaction_joined]
)
def test_returns_each_post_version_once_with_arbitrary_schema(spark, any_size, report):
    post_rows = [({"x": 1}, 1), ({"x": 1}, 1), ({"x": 2}, 1), ({}, 2), ({}, None)]
    reactions = [(1, "heart"), (1, "heart"), (2, "like"), (None, "heart")]
    tables = table(spark, "app_events", "post_id reaction", *reactions)
    tables["posts"] = make_df(
        spark, "`meta.tags` map<string, int>, post_id int", post_rows
    )
    assert_rows(report(spark, tables), ({"x": 1}, 1), ({"x": 2}, 1))


def test_artist_id_count_differs_from_track_count(spark):
    tables = table(
        spark,
        "song_rankings",
        "artist id trackname",
        ("a", 1, "x"),
        ("a", 2, "x"),
        ("a", 3, None),
    )
    assert_rows(charts.artist_appearances(spark, tables), ("a", 3))
    assert_rows(charts.artist_track_counts(spark, tables), ("a", 2))
    assert_rows(charts.artist_entry_count(spark, tables, artist="a"), (2,))
    assert_rows(charts.artist_entry_count(spark, tables, artist="A"), (0,))


def test_streak_ends_on_missing_day_but_not_on_duplicate_day(spark):
    days = [date(2021, 12, 31) + timedelta(offset) for offset in (0, 1, 1, 2, 4)]
    entries = [(1, "r", "a", "x", day) for day in days] + [
        (2, "r", "a", "x", date(2022, 1, 3))
    ]
    columns = "position chart_region artist trackname chart_date"
    tables = table(spark, "song_rankings", columns, *entries)
    assert_rows(
        charts.number_one_streaks(spark, tables),
        ("r", "a", "x", days[0], days[3], 3),
        ("r", "a", "x", days[4], days[4], 1),
    )
    assert_rows(
        charts.repeat_chart_toppers(spark, tables, min_days=4), ("a", "x", 4, 1)
    )
    assert_rows(charts.repeat_chart_toppers(spark, tables, min_days=5))


def test_unfinished_trip_counts_as_last_trip_but_not_last_use(spark):
    earlier = datetime(2012, 1, 1, 9)
    later = datetime(2012, 1, 1, 11)
    tables = table(
        spark,
        "bike_trips",
        "bike_number end_time",
        ("b", earlier),
        ("b", later),
        ("b", None),
    )
    assert_rows(bikes.last_trip_per_bike(spark, tables), ("b", None))
    assert_rows(bikes.last_use_per_bike(spark, tables), ("b", later))


def test_idle_threshold_is_168_hours_across_dst_change(spark):
    latest = datetime(2012, 3, 28, 12)
    cutoff = latest - timedelta(hours=168)
    trips = [("new", latest), ("week", cutoff), ("over", cutoff - timedelta(minutes=1))]
    idle_df = bikes.idle_bikes(
        spark, table(spark, "bike_trips", "bike_number end_time", *trips)
    )
    assert_rows(idle_df.select("bike_number", "fleet_last_used"), ("over", latest))


@pytest.mark.parametrize("report", [hotels.room_means, hotels.room_means_windowed])
def test_room_means_ignore_nulls_per_column(spark, report):
    stays = [("tent", 1), ("tent", 1), ("tent", 4), ("tent", None)]
    tables = table(spark, "hotel_stays", "property_type bedrooms", *stays)
    assert_rows(report(spark, tables), (None, "tent", None, 2.0))


def test_score_threshold_is_inclusive_and_null_score_has_zero_count(spark):
    reviews = [
        ("h", 9.5, "at"),
        ("h", 9.5, "at"),
        ("h", 9.6, "over"),
        ("h", None, "none"),
    ]
    tables = table(
        spark, "hotel_stays", "hotel_name reviewer_score review_text", *reviews
    )
    assert_rows(
        hotels.low_score_reviews(spark, tables, hotel="h"), (None, "at"), (None, "at")
    )
    assert_rows(
        hotels.review_score_histogram(spark, tables, hotel="h"),
        *[("h", 9.5, 2), ("h", 9.6, 1), ("h", None, 0)],
    )
