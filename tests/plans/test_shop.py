"""Example-based tests for the customer, sales and shipment reports."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.errors import ArithmeticException

from tallyworks.plans import customers, sales, shipments
from tests.support import assert_rows, make_df, rows, table

MARCH_DATE = date(2022, 3, 4)


def test_customers_without_orders_sort_last_within_same_name(spark, any_size):
    tables = table(
        spark,
        "shop_customers",
        "id first_name",
        (1, "Ann"),
        (2, "Ann"),
        (3, None),
        (4, "Al"),
    ) | table(
        spark,
        "online_orders",
        "cust_id order_details",
        (2, "b"),
        (2, "a"),
        (3, "c"),
        (9, "d"),
    )
    result_df = customers.customers_with_orders(spark, tables).select(
        "first_name", "order_details"
    )
    assert rows(result_df) == [
        ("Al", None),
        ("Ann", "a"),
        ("Ann", "b"),
        ("Ann", None),
        (None, "c"),
    ]


def test_duplicates_are_preserved_and_null_join_keys_do_not_match(spark, any_size):
    def run_report(*orders):
        tables = customer_tables | table(
            spark, "online_orders", "cust_id order_details", *orders
        )
        result_df = customers.customers_with_orders(spark, tables)
        return rows(result_df.select("first_name", "order_details"))

    customer_tables = table(
        spark, "shop_customers", "id first_name", (1, "Bo"), (1, "Bo"), (None, "")
    )
    assert run_report(*[(1, "a")] * 50, (1, None), (1, ""), (None, "b")) == [
        ("", None),
        *[("Bo", "")] * 2,
        *[("Bo", "a")] * 100,
        *[("Bo", None)] * 2,
    ]
    assert run_report() == [("", None), ("Bo", None), ("Bo", None)]


def test_named_customers_are_sorted_by_unselected_id_column(spark, any_size):
    names = [(30, "Eva"), (4, "Jill"), (10, "Eva"), (1, "eva")]
    costs = [(30, 1), (4, 2), (4, 2), (1, 3), (None, 4)]
    tables = table(spark, "shop_customers", "id first_name", *names)
    tables |= table(spark, "online_orders", "cust_id total_order_cost", *costs)

    def run_report(report, **params):
        return rows(
            report(spark, tables, **params).select("first_name", "total_order_cost")
        )

    jill = [("Jill", 2), ("Jill", 2)]
    eva = [("Eva", 1)]
    assert run_report(customers.orders_of_named_customers) == [*jill, *eva]
    assert run_report(customers.named_customers_with_any_orders) == [
        *jill,
        ("Eva", None),
        *eva,
    ]
    assert run_report(customers.orders_of_named_customers, names=["eva"]) == [
        ("eva", 3)
    ]


def test_null_email_flag_is_not_treated_as_missing_address(spark):
    flags = [("x", False), ("x", False), ("y", None), ("z", True)]
    tables = table(
        spark,
        "shop_customers",
        "home_library_code provided_email_address circulation_active_year "
        "notice_preference_definition",
        *[(*flag, 2016, "email") for flag in flags],
    )
    assert_rows(customers.libraries_missing_email(spark, tables), ("x",))
    assert_rows(customers.libraries_missing_email(spark, tables, year=2017))


def test_revenue_ranks_null_first_and_breaks_ties_by_product(spark):
    end_date = date(2022, 6, 30)
    tables = table(
        spark,
        "online_orders",
        "product_id units_sold cost_in_dollars order_date",
        *[(product_id, 2, 5, end_date) for product_id in (None, 6, 5, 4, 3, 2, 1)],
        (1, -1, 5, end_date),
        (7, 9, 9, date(2022, 7, 1)),
        (8, 1, None, end_date),
    )
    top_df = sales.top_products_by_revenue(spark, tables)
    assert rows(top_df) == [(8, None), (2, 10), (3, 10), (4, 10), (5, 10)]
    monthly_df = sales.top_products_per_month(spark, tables, k=1)
    assert_rows(monthly_df, ("2022-06", 1, 2, 10), ("2022-07", 1, 7, 81))


def test_int_amounts_are_widened_and_bigint_overflow_raises(spark):
    def compute_revenue(dtype, amount):
        ddl = f"order_date date, product_id int, units_sold {dtype}, cost_in_dollars {dtype}"
        orders_df = make_df(spark, ddl, [(MARCH_DATE, 1, amount, amount)])
        return rows(sales.top_products_by_revenue(spark, {"online_orders": orders_df}))

    assert compute_revenue("int", 2**30) == [(1, 2**60)]
    with pytest.raises(ArithmeticException):
        compute_revenue("bigint", 2**32)


@pytest.mark.parametrize(
    ("profits", "winner"),
    [([5.0, 9.0], "1"), ([9.0, math.nan], "1"), ([None, math.nan], "0")],
)
def test_profit_ranks_null_then_nan_then_numbers(spark, profits, winner):
    companies = [(str(i), profit, "BUILDING") for i, profit in enumerate(profits)]
    tables = (
        table(spark, "customer", "c_name c_acctbal c_mktsegment", *companies)
        | table(spark, "nation", "n_nationkey n_regionkey", (1, 1))
        | table(spark, "region", "r_regionkey r_name", (1, "ASIA"))
    )
    assert_rows(sales.most_profitable_company(spark, tables), (None, winner))


def test_shipments_are_deduplicated_by_null_safe_composite_key(spark):
    shipment_keys = [
        (1, 23),
        (12, 3),
        (1, 23),
        (1, None),
        (None, 1),
        (None, None),
        (None, None),
    ]
    tables = table(
        spark,
        "online_orders",
        "shipment_id sub_id shipment_date",
        *[(*key, MARCH_DATE) for key in shipment_keys],
        (1, 23, None),
    )
    assert rows(shipments.monthly_shipments(spark, tables)) == [
        ("2022-03", 5),
        (None, 1),
    ]
    assert_rows(
        shipments.approx_monthly_shipments(spark, tables),
        ("2022-03", 7, 5),
        (None, 1, 1),
    )
