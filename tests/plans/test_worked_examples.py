"""Test reports against hand-computed results that exercise tie-breaking and null handling."""

from __future__ import annotations

import math
from datetime import date, datetime

from tallyworks.plans import (
    charts,
    customers,
    events,
    hotels,
    pay,
    posts,
    salary_history,
    sales,
    shipments,
    users,
)
from tests.support import assert_rows, rows, table

EARLY = datetime(2022, 1, 1)
LATE = datetime(2022, 2, 1)


def test_salary_vs_department_mean(spark, any_size):
    workers = [
        ("HR", "a", 50_000),
        ("HR", "b", 60_000),
        ("IT", "c", 80_000),
        ("IT", "d", 100_000),
    ]
    tables = table(spark, "workers", "department first_name salary", *workers)
    means = {"HR": 55_000.0, "IT": 90_000.0}
    expected = [(*worker, means[worker[0]]) for worker in workers]
    assert_rows(pay.salary_vs_department_mean(spark, tables), *expected)


def test_client_device_mix(spark):
    records = [
        ("a", "MAC", 1),
        ("a", "mac", 1),
        ("a", "mac ", None),
        ("a", None, 2),
        (None, "", 3),
    ]
    tables = table(
        spark, "app_events", "client_id device user_id", *records, ("A", "É", 1)
    )
    assert_rows(
        events.client_device_mix(spark, tables),
        ("a", "mac", 2, 1, 0.5),
        ("a", "mac ", 1, 0, 0.25),
        ("a", None, 1, 1, 0.25),
        (None, "", 1, 1, 1.0),
        ("A", "é", 1, 1, 1.0),
    )


def test_current_payroll_by_department(spark):
    records = [
        *[(1, 3, 10), (1, 1, 20), (1, 1, 20)],
        *[(2, 1, 40), (2, 3, 40)],
        *[(3, 3, 99), (3, 2, None)],
        *[(4, 3, 5), (4, None, 5)],
        *[(5, 77, 6), (6, 4, 10), (7, 5, None), (None, 1, 1000)],
    ]
    departments = [
        (1, "Sales"),
        (2, "Sales"),
        (3, "sales"),
        (4, None),
        (5, "Unpaid"),
        (6, "Empty"),
    ]
    tables = table(spark, "salary_records", "id department_id salary", *records)
    tables |= table(spark, "departments", "id department", *departments)
    assert_rows(
        salary_history.current_payroll_by_department(spark, tables),
        ("Sales", 2, 20, 20.0),
        ("sales", 1, 40, 40.0),
        (None, 3, 21, 7.0),
        ("Unpaid", 1, None, None),
    )


def test_salary_progression(spark):
    records = [
        (1, 30),
        (1, 10),
        (1, 10),
        (1, None),
        (1, 20),
        (2, 5),
        (3, None),
        (None, 7),
    ]
    tables = table(spark, "salary_records", "id salary", *records)
    assert_rows(
        salary_history.salary_progression(spark, tables), (1, 10, 30, 2), (2, 5, 5, 0)
    )


def test_customer_order_summary(spark):
    orders = [
        *[
            (1, 7, 10, EARLY),
            (1, 7, 10, EARLY),
            (1, 8, -5, LATE),
            (1, None, None, None),
        ],
        *[(2, None, None, None), (9, 7, 50, LATE), (None, 7, 50, LATE)],
    ]
    columns = "cust_id product_id total_order_cost order_date"
    tables = table(spark, "online_orders", columns, *orders)
    tables |= table(
        spark, "shop_customers", "id city", (1, "Oslo"), (2, None), (3, "Rome")
    )
    assert_rows(
        customers.customer_order_summary(spark, tables),
        (1, "Oslo", 4, 2, 15, LATE.date()),
        (2, None, 1, 0, 0, None),
        (3, "Rome", 0, 0, 0, None),
    )


def test_top_customers_per_city(spark):
    cities = [
        (1, "Oslo"),
        (2, "Oslo"),
        (3, "Oslo"),
        (4, "oslo"),
        (5, None),
        (6, None),
        (7, None),
    ]
    orders = [
        (1, 30),
        (1, -20),
        (2, 10),
        (3, 6),
        (3, 6),
        (4, 1),
        (5, -3),
        (6, None),
        (8, 99),
    ]
    tables = table(spark, "shop_customers", "id city", *cities)
    tables |= table(spark, "online_orders", "cust_id total_order_cost", *orders)
    top_df = customers.top_customers_per_city(spark, tables, k=2).drop(
        "first_name", "last_name"
    )
    assert_rows(
        top_df,
        ("Oslo", 1, 3, 12),
        ("Oslo", 2, 1, 10),
        ("oslo", 1, 4, 1),
        (None, 1, 5, -3),
    )


def test_hotel_scores_vs_city_mean(spark):
    reviews = [
        *[
            ("x", "A", 9.0),
            ("x", "A", 9.0),
            ("x", "A", 6.0),
            ("x", "a", 4.0),
            (None, "A", 2.0),
        ],
        *[
            ("x", None, 1.0),
            ("x", "A", math.nan),
            ("x", "A", math.inf),
            ("x", "B", None),
        ],
    ]
    tables = table(spark, "hotel_stays", "city hotel_name reviewer_score", *reviews)
    assert_rows(
        hotels.hotel_scores_vs_city_mean(spark, tables),
        *[("x", "A", 3, 8.0, 7.0), ("x", "a", 1, 4.0, 7.0), (None, "A", 1, 2.0, 2.0)],
    )


def test_last_event_per_user(spark):
    expected = [
        (1, 1, LATE, None, None),
        (2, 9, LATE, "z", "z"),
        (3, 5, LATE, "B", "z"),
        (4, 5, LATE, "a", "B"),
    ]
    discarded = [
        *[(1, 9, EARLY, "a", "a"), (1, 9, None, "a", "a"), (2, 8, LATE, "a", "a")],
        *[(3, 5, LATE, "a", "a"), (3, 5, LATE, None, "a")],
        *[(4, 5, LATE, "a", "a"), (4, 5, LATE, "a", None)],
        *[(5, 1, None, "a", "a"), (None, 1, LATE, "a", "a")],
    ]
    columns = "user_id event_id time_id event_name device"
    tables = table(spark, "app_events", columns, *discarded, *expected, *expected)
    assert_rows(users.last_event_per_user(spark, tables), *expected)


def test_monthly_shipments_by_position(spark):
    shipment_keys = [(1, 23), (12, 3), (1, 23), (1, None), (None, 1), (None, None)]
    orders = [
        *((EARLY, *key) for key in shipment_keys),
        (date(2021, 1, 9), 1, 23),
        (None, 1, 23),
    ]
    tables = table(spark, "online_orders", "shipment_date shipment_id sub_id", *orders)
    counts_df = shipments.monthly_shipments_by_position(spark, tables)
    assert_rows(counts_df, ("2022-01", 5), ("2021-01", 1), (None, 1))


def test_monthly_deliveries_with_custom_date_format(spark):
    orders = [("31.1.2022", 1), ("01.01.2022", 2), ("2022-01-05", 3)]
    tables = table(spark, "online_orders", "delivered_text shipment_id", *orders)
    counts_df = shipments.monthly_deliveries_from_text(
        spark, tables, date_format="D.M.YYYY"
    )
    assert rows(counts_df) == [("2022-01", 2), (None, 1)]


def test_most_profitable_per_sector(spark):
    companies = [
        *[("a", "loses less", -1.0, 9), ("a", "loses", -2.0, 1), ("a", "", None, 1)],
        *[
            ("b", "Z", 5.0, 2),
            ("b", "y", 5.0, 1),
            ("b", None, 5.0, 1),
            ("b", "", math.nan, 1),
        ],
        *[
            (None, "x", 5.0, 2),
            (None, "x", 5.0, 1),
            (None, "x", 5.0, None),
            ("c", "", None, 1),
        ],
    ]
    tables = table(
        spark, "customer", "c_mktsegment c_name c_acctbal c_nationkey", *companies
    )
    tables |= table(spark, "nation", "n_nationkey n_regionkey", (1, 1), (2, 2))
    tables |= table(spark, "region", "r_regionkey r_name", (1, "ASIA"), (2, "EUROPE"))
    assert_rows(
        sales.most_profitable_per_sector(spark, tables),
        *[
            ("a", None, "loses less", -1.0),
            ("b", "EUROPE", "Z", 5.0),
            (None, "ASIA", "x", 5.0),
        ],
    )


def test_post_reaction_summary(spark):
    reactions = [
        *[
            (1, 10, "heart", 5),
            (1, 10, "heart", 5),
            (1, 11, "Heart", 5),
            (1, 12, "like", None),
        ],
        *[(1, 10, "like", 6), (1, 13, None, 7), (2, 14, None, 7), (9, 15, "heart", 5)],
    ]
    tables = table(spark, "app_events", "post_id event_id reaction user_id", *reactions)
    tables |= table(spark, "posts", "post_id", (1,), (1,), (2,), (None,))
    assert_rows(posts.post_reaction_summary(spark, tables), (1, 3, 1, 2), (2, 0, 0, 0))


def test_top_position_counts(spark):
    rankings = [
        *[
            (1, 1, "Tide"),
            (1, 1, "Tide"),
            (2, 1, "Tide"),
            (3, 2, "Tide"),
            (4, None, "Tide"),
        ],
        *[
            (5, 1, None),
            (6, 1, None),
            (7, 1, "tide"),
            (None, 1, "No id"),
            (8, 2, "Second"),
        ],
    ]
    tables = table(spark, "song_rankings", "id position trackname", *rankings)
    counts = rows(charts.top_position_counts(spark, tables))
    assert counts == [("Tide", 3), (None, 2), ("tide", 1), ("No id", 0)]


def test_top_track_per_artist(spark):
    rankings = [
        *[("a", "x", 5), ("a", "x", 5), ("a", "X", 10), ("a", "y", 9), ("A", "x", 0)],
        *[("a", None, 99), ("a", "z", None), (None, "x", 99), ("b", "x", None)],
    ]
    tables = table(spark, "song_rankings", "artist trackname streams", *rankings)
    top_df = charts.top_track_per_artist(spark, tables)
    assert_rows(top_df, ("a", "x", 10, 29), ("a", "X", 10, 29), ("A", "x", 0, 0))
