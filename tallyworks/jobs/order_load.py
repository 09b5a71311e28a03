"""Load raw orders into a table partitioned by month, and quarantine the invalid ones.

``work_dir/accepted`` and ``work_dir/quarantine`` are plain Parquet tables. Both are partitioned by
load and order month, the quarantine also by outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_year_month
from tallyworks.functions.numbers import null_to_zero
from tallyworks.functions.predicates import all_not_null
from tallyworks.jobs.loads import ACCEPTED, load_with_quarantine
from tallyworks.operators.joins import with_match_flag
from tallyworks.plans.customers import read_customers
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import Tables, read_stream
from tallyworks.streaming.runner import DEFAULT_TRIGGER, Pace, prepare_stream_folder


def load_orders_validated(
    spark: SparkSession,
    tables: Tables,
    *,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Load new order files, and return the stored row count and cost per month and outcome."""
    columns = SCHEMAS["online_orders"].names
    orders_df = read_stream(
        spark, tables, "online_orders", columns, pace.files_per_batch
    )
    customers_df = read_customers(spark, tables)
    folder = prepare_stream_folder(spark, work_dir, "load_orders_validated")

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        # A long-running query must reload customers to see those who signed up after it started.
        current_customers_df = (
            read_customers(spark, tables) if pace.poll_every else customers_df
        )
        return validate_orders(batch_df, current_customers_df).withColumn(
            "year_month", format_year_month("order_date")
        )

    stored_df = load_with_quarantine(
        orders_df, validate_batch, "year_month string", folder, pace, ["year_month"]
    )
    return stored_df.groupBy("year_month", "outcome").agg(
        F.count("*").alias("row_count"),
        null_to_zero(F.sum("total_order_cost")).alias("total_cost"),
    )


def validate_orders(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first check that each order fails, or ``accepted``."""
    outcome = (
        F.when(~all_not_null("order_date"), "no_date")
        .when(~all_not_null("units_sold", "cost_in_dollars"), "no_amount")
        .when(~F.col("known"), "no_customer")
        .otherwise(ACCEPTED)
    )
    flagged_df = with_match_flag(orders_df, customers_df, ["cust_id"], "known")
    return flagged_df.withColumn("outcome", outcome).drop("known")


ORDER_OUTCOMES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS year_month,
       CASE WHEN order_date IS NULL THEN 'no_date'
            WHEN units_sold IS NULL OR cost_in_dollars IS NULL THEN 'no_amount'
            WHEN id IS NULL THEN 'no_customer'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count, coalesce(sum(total_order_cost), 0)::BIGINT AS total_cost
FROM online_orders LEFT JOIN shop_customers ON id = cust_id GROUP BY ALL
"""
