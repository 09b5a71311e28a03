"""Streaming reports on online orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import format_year_month
from tallyworks.plans.sales import (
    PERIOD_END,
    PERIOD_START,
    SALE_COLUMNS,
    get_top_products,
)
from tallyworks.plans.shipments import PARCEL_KEY
from tallyworks.sources.tables import Tables, read_stream
from tallyworks.streaming.memory import maintain_distinct_counts
from tallyworks.streaming.results import write_snapshots
from tallyworks.streaming.runner import DEFAULT_TRIGGER, Pace, prepare_stream_folder


def stream_top_products(
    spark: SparkSession,
    tables: Tables,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    k: int = 5,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the top ``k`` products by revenue between two dates.

    Returned orders can drop a product out of the top ``k`` and bring another back in, so state
    holds the revenue of every product, not only of the current top ``k``.
    """
    orders = read_stream(
        spark, tables, "online_orders", SALE_COLUMNS, pace.files_per_batch
    )
    folder = prepare_stream_folder(
        spark, work_dir, "stream_top_products", start=start, end=end, k=k
    )
    return write_snapshots(get_top_products(orders, start, end, k), folder, pace)


def stream_monthly_shipments(
    spark: SparkSession,
    tables: Tables,
    *,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the distinct parcel count per shipment month."""
    columns = ("shipment_date", *PARCEL_KEY)
    orders = read_stream(spark, tables, "online_orders", columns, pace.files_per_batch)
    return maintain_distinct_counts(
        orders,
        ["year_month"],
        PARCEL_KEY,
        "shipment_count",
        prepare_stream_folder(spark, work_dir, "stream_monthly_shipments"),
        pace,
        periods={"year_month": format_year_month("shipment_date")},
    )
