"""Customer and order queries. Orders with no matching customer are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_to_zero
from tallyworks.functions.ordering import ascending, descending
from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.counting import distinct_count
from tallyworks.operators.joins import (
    join_children,
    join_selective_lookup,
    prefilter_by_keys,
)
from tallyworks.operators.ranking import sort_ascending, top_k_per_key
from tallyworks.operators.sizing import is_broadcastable, get_shuffle_partitions
from tallyworks.operators.skew import ROW_HASH_COLUMN, tie_breaker, with_row_hash
from tallyworks.sources.tables import Tables, read_table

DEFAULT_NAMES = ("Jill", "Eva")

_ORDER_LINE_COLUMNS = ("order_date", "order_details", "total_order_cost")


def read_customers(spark: SparkSession, tables: Tables, *columns: str) -> DataFrame:
    """Read customers, renaming ``id`` to ``cust_id`` to match the join key in orders."""
    customers = read_table(spark, tables, "shop_customers", "id", *columns)
    return customers.withColumnRenamed("id", "cust_id")


def _read_orders_with_row_hash(
    spark: SparkSession, tables: Tables, *columns: str
) -> DataFrame:
    """Read orders and add ``ROW_HASH_COLUMN`` as a sort tie-breaker.

    A sort sends rows with equal keys to the same partition. Without the tie-breaker, a single task
    would process all orders of the largest customer.
    """
    return with_row_hash(
        read_table(spark, tables, "online_orders", "cust_id", *columns)
    )


def customers_with_orders(spark: SparkSession, tables: Tables) -> DataFrame:
    """Left join customers to their order details, sorted by first name and order details."""
    customers = read_customers(spark, tables, "first_name", "last_name", "city")
    orders = _read_orders_with_row_hash(spark, tables, "order_details")
    joined = join_children(customers, orders, ["cust_id"], coarse_spread=True)
    joined = joined.withColumn("_tie", tie_breaker(joined, "cust_id", ROW_HASH_COLUMN))
    sort_keys = ("first_name", "order_details", "_tie")
    if not is_broadcastable(orders):
        # Spark would coalesce partitions by compressed size, which understates a hot key's rows.
        joined = joined.repartitionByRange(
            get_shuffle_partitions(joined), *map(ascending, sort_keys)
        )
    sorted_df = sort_ascending(joined, *sort_keys)
    return sorted_df.select("first_name", "last_name", "city", "order_details")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT first_name, last_name, city, order_details
FROM shop_customers LEFT JOIN online_orders ON cust_id = id
"""


def _read_customers_by_name(
    spark: SparkSession, tables: Tables, names: Sequence[str]
) -> DataFrame:
    return read_customers(spark, tables, "first_name").filter(
        F.col("first_name").isin(*names)
    )


def orders_of_named_customers(
    spark: SparkSession, tables: Tables, *, names: Sequence[str] = DEFAULT_NAMES
) -> DataFrame:
    """Return orders for customers whose first name is in ``names``, sorted by customer id."""
    orders = _read_orders_with_row_hash(spark, tables, *_ORDER_LINE_COLUMNS)
    joined = join_selective_lookup(
        orders, _read_customers_by_name(spark, tables, names), ["cust_id"]
    )
    return sort_ascending(joined, "cust_id", ROW_HASH_COLUMN).select(
        "first_name", *_ORDER_LINE_COLUMNS
    )


ORDERS_OF_NAMED_CUSTOMERS_SQL = """
SELECT first_name, order_date, order_details, total_order_cost
FROM shop_customers JOIN online_orders ON cust_id = id WHERE first_name IN ('Jill', 'Eva')
"""


def named_customers_with_any_orders(
    spark: SparkSession, tables: Tables, *, names: Sequence[str] = DEFAULT_NAMES
) -> DataFrame:
    """Left join customers whose first name is in ``names`` to orders, sorted by customer id."""
    customers = _read_customers_by_name(spark, tables, names)
    orders = prefilter_by_keys(
        _read_orders_with_row_hash(spark, tables, *_ORDER_LINE_COLUMNS),
        customers,
        ["cust_id"],
    )
    joined = join_children(customers, orders, ["cust_id"])
    return sort_ascending(joined, "cust_id", ROW_HASH_COLUMN).select(
        "first_name", *_ORDER_LINE_COLUMNS
    )


NAMED_CUSTOMERS_WITH_ANY_ORDERS_SQL = """
SELECT first_name, order_date, order_details, total_order_cost
FROM shop_customers LEFT JOIN online_orders ON cust_id = id WHERE first_name IN ('Jill', 'Eva')
"""


def customer_order_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return order count, distinct product count, total spend and last order date per customer.

    Customers with no orders are included.
    """
    columns = ("cust_id", "product_id", "total_order_cost", "order_date")
    per_customer = (
        read_table(spark, tables, "online_orders", *columns)
        .groupBy("cust_id")
        .agg(
            F.count("*").alias("order_count"),
            distinct_count("product_id").alias("product_count"),
            F.sum("total_order_cost").alias("total_spend"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    summary = read_customers(spark, tables, "city").join(
        per_customer, "cust_id", "left"
    )
    metric_columns = ("order_count", "product_count", "total_spend")
    return summary.withColumns({name: null_to_zero(name) for name in metric_columns})


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT id AS cust_id, city, count(online_orders.cust_id) AS order_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(total_order_cost), 0)::BIGINT AS total_spend, max(order_date) AS last_order_date
FROM shop_customers LEFT JOIN online_orders ON online_orders.cust_id = id GROUP BY ALL
"""


def top_customers_per_city(
    spark: SparkSession, tables: Tables, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` customers by total spend in each city, breaking ties by lowest id."""
    spend = (
        read_table(spark, tables, "online_orders", "cust_id", "total_order_cost")
        .filter(all_not_null("total_order_cost"))
        .groupBy("cust_id")
        .agg(F.sum("total_order_cost").alias("total_spend"))
    )
    customers = read_customers(spark, tables, "city", "first_name", "last_name")
    sort_order = [descending("total_spend"), ascending("cust_id")]
    ranked = top_k_per_key(
        customers.join(spend, "cust_id"), ["city"], sort_order, k, "spend_rank"
    )
    return ranked.select(
        "city", "spend_rank", "cust_id", "first_name", "last_name", "total_spend"
    )


TOP_CUSTOMERS_PER_CITY_SQL = """
SELECT city, row_number() OVER (PARTITION BY city ORDER BY total_spend DESC, id) AS spend_rank,
       cust_id, first_name, last_name, total_spend
FROM (SELECT cust_id, sum(total_order_cost)::BIGINT AS total_spend FROM online_orders GROUP BY ALL)
JOIN shop_customers ON id = cust_id
WHERE total_spend IS NOT NULL QUALIFY spend_rank <= 5
"""


def libraries_missing_email(
    spark: SparkSession, tables: Tables, *, year: int = 2016, preference: str = "email"
) -> DataFrame:
    """Return the distinct home libraries of members who did not provide an email address.

    Only members last active in ``year`` with the given notice ``preference`` are considered.
    """
    members = read_table(
        spark,
        tables,
        "shop_customers",
        "home_library_code",
        "circulation_active_year",
        "notice_preference_definition",
        "provided_email_address",
    )
    members_without_email = members.filter(
        (F.col("circulation_active_year") == year)
        & (F.col("notice_preference_definition") == preference)
        & ~F.col("provided_email_address")
    )
    return members_without_email.select("home_library_code").distinct()


LIBRARIES_MISSING_EMAIL_SQL = """
SELECT DISTINCT home_library_code FROM shop_customers
WHERE circulation_active_year = 2016 AND notice_preference_definition = 'email'
  AND NOT provided_email_address
"""
