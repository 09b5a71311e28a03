"""Rankings of products by revenue and companies by profit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import CALENDAR_MONTH
from tallyworks.functions.ordering import ascending, descending
from tallyworks.functions.predicates import all_not_null, is_number
from tallyworks.operators.counting import aggregate_per_period
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.ranking import top_k, top_k_per_key, top_row_per_key
from tallyworks.sources.tables import Tables, read_table

SALE_COLUMNS = ("order_date", "product_id", "units_sold", "cost_in_dollars")

# The default reporting period: the first half of 2022.
PERIOD_START = date(2022, 1, 1)
PERIOD_END = date(2022, 6, 30)


def _total_revenue() -> Column:
    return F.sum(F.col("units_sold") * F.col("cost_in_dollars")).alias("total_revenue")


def _revenue_order() -> list[Column]:
    return [descending("total_revenue"), ascending("product_id")]


def get_top_products(orders: DataFrame, start: date, end: date, k: int) -> DataFrame:
    """Return the top ``k`` products by revenue from ``start`` to ``end`` (batch or streaming)."""
    period_orders = orders.filter(F.col("order_date").between(start, end))
    return top_k(
        period_orders.groupBy("product_id").agg(_total_revenue()), _revenue_order(), k
    )


def top_products_by_revenue(
    spark: SparkSession,
    tables: Tables,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` products by revenue from ``start`` to ``end``, inclusive.

    Product returns reduce revenue, and ties are broken by lowest product id. A product whose sale
    amounts are all null has null revenue, which ranks first.
    """
    return get_top_products(
        read_table(spark, tables, "online_orders", *SALE_COLUMNS), start, end, k
    )


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT product_id, sum(units_sold * cost_in_dollars)::BIGINT AS total_revenue
FROM online_orders WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
GROUP BY ALL ORDER BY total_revenue DESC NULLS FIRST, product_id LIMIT 5
"""


def top_products_per_month(
    spark: SparkSession, tables: Tables, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue in each calendar month.

    Sales with a null date, product or amount are excluded. Ties are broken by lowest product id.
    """
    orders = read_table(spark, tables, "online_orders", *SALE_COLUMNS)
    sales = orders.filter(all_not_null(*SALE_COLUMNS))
    monthly = aggregate_per_period(
        sales, "order_date", CALENDAR_MONTH, _total_revenue(), keys=["product_id"]
    )
    ranked = top_k_per_key(monthly, ["year_month"], _revenue_order(), k, "revenue_rank")
    return ranked.select("year_month", "revenue_rank", "product_id", "total_revenue")


TOP_PRODUCTS_PER_MONTH_SQL = """
SELECT year_month,
       row_number() OVER (PARTITION BY year_month ORDER BY total_revenue DESC, product_id)
       AS revenue_rank,
       product_id, total_revenue
FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, product_id,
             sum(units_sold * cost_in_dollars)::BIGINT AS total_revenue
      FROM online_orders GROUP BY ALL)
WHERE year_month IS NOT NULL AND product_id IS NOT NULL AND total_revenue IS NOT NULL
QUALIFY revenue_rank <= 5
"""


def _read_companies(
    spark: SparkSession, tables: Tables, condition: Column
) -> DataFrame:
    """Read matching ``customer`` rows, mapping market segment to sector and balance to profit."""
    columns = ("c_name", "c_mktsegment", "c_acctbal", "c_nationkey")
    companies = read_table(spark, tables, "customer", *columns)
    nations = read_table(spark, tables, "nation", "n_nationkey", "n_regionkey")
    regions = read_table(spark, tables, "region", "r_regionkey", "r_name")

    companies = companies.toDF("company", "sector", "profit", "nation").filter(
        condition
    )
    companies = join_lookup(
        companies, nations.toDF("nation", "region"), ["nation"], "left"
    )
    return join_lookup(
        companies, regions.toDF("region", "continent"), ["region"], "left"
    )


_COMPANIES_SQL = """
SELECT c_mktsegment AS sector, r_name AS continent, c_name AS company, c_acctbal AS profit
FROM customer
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
"""


def _profit_order() -> list[Column]:
    return [descending("profit"), ascending("company"), ascending("continent")]


def most_profitable_company(
    spark: SparkSession, tables: Tables, *, sector: str = "BUILDING"
) -> DataFrame:
    """Return the most profitable company in ``sector``, with its continent if available.

    Null profit ranks first, then NaN. Ties are broken by name, then continent, both ascending.
    """
    companies = _read_companies(spark, tables, F.col("sector") == sector)
    return top_k(companies, _profit_order(), 1).select("continent", "company")


MOST_PROFITABLE_COMPANY_SQL = f"""
SELECT continent, company FROM ({_COMPANIES_SQL})
WHERE sector = 'BUILDING' ORDER BY profit DESC NULLS FIRST, company, continent LIMIT 1
"""


def most_profitable_per_sector(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the most profitable company in each sector, excluding null and NaN profits."""
    companies = _read_companies(spark, tables, is_number("profit"))
    top_companies = top_row_per_key(companies, ["sector"], _profit_order())
    return top_companies.select("sector", "continent", "company", "profit")


MOST_PROFITABLE_PER_SECTOR_SQL = f"""
SELECT DISTINCT ON (sector) * FROM ({_COMPANIES_SQL})
WHERE NOT isnan(profit) ORDER BY profit DESC, company, continent
"""
