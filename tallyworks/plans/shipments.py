"""Shipment counts per calendar month.

A parcel is identified by the composite key (shipment_id, sub_id) and may contain several orders.
Keys containing nulls are counted, and each key is counted once in every month in which it occurs.
Rows with a null date are grouped under a null month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.dates import (
    CALENDAR_MONTH,
    ISO_DATE,
    format_year_month,
    parse_date,
)
from tallyworks.operators.counting import (
    distinct_count,
    count_distinct_per_period,
    aggregate_per_period,
)
from tallyworks.operators.ranking import sort_ascending
from tallyworks.operators.sketches import distinct_estimate
from tallyworks.sources.tables import Tables, read_table

PARCEL_KEY = ("shipment_id", "sub_id")


def _count_parcels_per_month(orders: DataFrame, date_col: ColumnOrName) -> DataFrame:
    counts = count_distinct_per_period(
        orders, date_col, CALENDAR_MONTH, PARCEL_KEY, "shipment_count"
    )
    return sort_ascending(counts, "year_month")


def monthly_shipments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count distinct parcels per shipment month, sorted by month."""
    orders = read_table(spark, tables, "online_orders", "shipment_date", *PARCEL_KEY)
    return _count_parcels_per_month(orders, "shipment_date")


def monthly_shipments_by_position(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the same counts as ``monthly_shipments``, unsorted, grouping by column ordinal."""
    orders = read_table(spark, tables, "online_orders", "shipment_date", *PARCEL_KEY)
    with_month = orders.select(
        format_year_month("shipment_date").alias("year_month"), *PARCEL_KEY
    )
    return with_month.groupBy(1).agg(
        distinct_count(*PARCEL_KEY).alias("shipment_count")
    )


MONTHLY_SHIPMENTS_SQL = """
SELECT year_month, count(*) AS shipment_count
FROM (SELECT DISTINCT strftime(shipment_date, '%Y-%m') AS year_month, shipment_id, sub_id
      FROM online_orders)
GROUP BY ALL
"""


def monthly_deliveries_from_text(
    spark: SparkSession, tables: Tables, *, date_format: str = ISO_DATE
) -> DataFrame:
    """Count distinct parcels per delivery month, parsed from a date string and sorted by month.

    Invalid dates and strings that don't match ``date_format`` exactly are null (see ``parse_date``).
    """
    orders = read_table(spark, tables, "online_orders", "delivered_text", *PARCEL_KEY)
    return _count_parcels_per_month(orders, parse_date("delivered_text", date_format))


MONTHLY_DELIVERIES_FROM_TEXT_SQL = """
SELECT year_month, count(*) AS shipment_count
FROM (SELECT DISTINCT shipment_id, sub_id,
             CASE WHEN length(delivered_text) = 10
                   AND try_cast(delivered_text AS DATE)::VARCHAR = delivered_text
                  THEN left(delivered_text, 7) END AS year_month
      FROM online_orders)
GROUP BY ALL
"""


def approx_monthly_shipments(
    spark: SparkSession, tables: Tables, *, error: float = 0.01
) -> DataFrame:
    """Count order rows and estimate distinct parcels per month, without shuffling parcel keys.

    ``error`` is the estimate's relative standard error.
    """
    orders = read_table(spark, tables, "online_orders", "shipment_date", *PARCEL_KEY)
    return aggregate_per_period(
        orders,
        "shipment_date",
        CALENDAR_MONTH,
        F.count("*").alias("row_count"),
        distinct_estimate(*PARCEL_KEY, error=error).alias("shipment_estimate"),
    )
