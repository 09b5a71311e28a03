"""Incrementally refresh monthly active user counts, accounting for late-arriving events.

Distinct counts are not additive, so the job also stores the set of active users per delivery,
month and client. Months affected by a delivery are recomputed from those sets without rereading
the events of earlier deliveries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_year_month, month_start
from tallyworks.jobs.deliveries import (
    BATCH_COLUMN,
    make_batch_id,
    read_increment,
    list_pending_batches,
)
from tallyworks.operators.members import (
    member_count,
    build_member_sets,
    union_member_sets,
)
from tallyworks.plans.users import VISIT_COLUMNS
from tallyworks.sources.scratch import resolve_work_folder
from tallyworks.sources.tables import Tables, read_table
from tallyworks.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def monthly_users_late_refresh(
    spark: SparkSession,
    tables: Tables,
    *,
    delivery_id: str = "",
    work_dir: str | None = None,
) -> DataFrame:
    """Refresh and return the distinct user and row counts per client and calendar month.

    New events (see ``deliveries``) are aggregated in a single pass, then processed in batches by
    quarter of arrival. Each batch rewrites only the affected month partitions of
    ``work_dir/monthly_users``. The result does not depend on how the events are split or ordered.
    """
    columns = (*VISIT_COLUMNS, "received_at")
    template_df = _aggregate_user_activity(
        read_table(spark, tables, "app_events", *columns), 0
    )
    folder = resolve_work_folder(spark, work_dir)
    activity_table = VersionedTable(
        folder / "user_activity", template_df.schema, [BATCH_COLUMN, "year_month"]
    )
    monthly_table = VersionedTable(
        folder / "monthly_users",
        _count_monthly_users(template_df).schema,
        ["year_month"],
    )

    delivery_options = {
        "delivery_id": delivery_id,
        "exactly_once": work_dir is not None,
    }
    if increment := read_increment(
        spark,
        tables,
        "app_events",
        columns,
        activity_table.progress,
        **delivery_options,
    ):
        activity_table.publish(
            _aggregate_user_activity(increment.rows, activity_table.next_number),
            increment.receipts,
        )
    for batch_id in list_pending_batches(activity_table, monthly_table):
        log.info("taking in the events of batch %s", batch_id)
        monthly_table.publish(
            _count_monthly_users(_get_affected_activity(activity_table, batch_id)),
            {BATCH_COLUMN: batch_id},
        )
    return monthly_table.read()


def _aggregate_user_activity(events_df: DataFrame, delivery_number: int) -> DataFrame:
    keys = [
        "client_id",
        F.trunc("received_at", "quarter").alias(BATCH_COLUMN),
        month_start("time_id").alias("year_month"),
    ]
    user_sets_df = build_member_sets(
        events_df, keys, "user_id", F.count("*").alias("row_count")
    )
    partition_cols = {
        BATCH_COLUMN: make_batch_id(delivery_number, BATCH_COLUMN),
        "year_month": format_year_month("year_month"),
    }
    return user_sets_df.withColumns(partition_cols)


def _get_affected_activity(activity_table: VersionedTable, batch_id: str) -> DataFrame:
    """Read all activity up to and including a batch, for the months that the batch affects."""
    months = {
        partition["year_month"]
        for partition in activity_table.partitions()
        if partition[BATCH_COLUMN] == batch_id
    }
    return activity_table.read(
        lambda partition: partition["year_month"] in months
        and partition[BATCH_COLUMN] <= batch_id
    )


def _count_monthly_users(activity_df: DataFrame) -> DataFrame:
    keys = ["client_id", "year_month"]
    row_count = F.sum("row_count").alias("row_count")
    user_sets_df = union_member_sets(activity_df, keys, row_count)
    return user_sets_df.groupBy(*keys).agg(member_count().alias("user_num"), row_count)


CALENDAR_MONTH_USERS_SQL = """
SELECT client_id, strftime(time_id, '%Y-%m') AS year_month, count(DISTINCT user_id) AS user_num,
       count(*) AS row_count
FROM app_events GROUP BY ALL
"""
