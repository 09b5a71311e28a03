"""Maintain a table of current salary records by upserting payroll deliveries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import DEFAULT_NUM_BUCKETS
from tallyworks.jobs.deliveries import (
    BATCH_COLUMN,
    make_batch_id,
    read_increment,
    list_pending_batches,
)
from tallyworks.jobs.keyed_tables import BucketedTable
from tallyworks.plans.salary_history import RECORD_COLUMNS, current_records
from tallyworks.sources.scratch import resolve_work_folder
from tallyworks.sources.tables import Tables, read_table
from tallyworks.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def current_salary_upsert(
    spark: SparkSession,
    tables: Tables,
    *,
    buckets: int = DEFAULT_NUM_BUCKETS,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert each year's salary records into the current salaries table and return the table.

    New ids are inserted, and an existing row is updated only by a higher-ranked record. Stale or
    duplicate records therefore have no effect, regardless of how the input is split or ordered.

    New input is reduced to the top-ranked record per year and id in a single pass. Each yearly
    merge rewrites only the affected ``buckets`` of ``work_dir/current_salaries``.
    """
    columns = (*RECORD_COLUMNS, "loaded_on")
    template_df = _get_current_records_per_year(
        read_table(spark, tables, "salary_records", *columns), 0
    )
    folder = resolve_work_folder(spark, work_dir)
    staging_table = VersionedTable(
        folder / "delivered_salaries", template_df.schema, [BATCH_COLUMN]
    )
    target_table = BucketedTable(
        folder / "current_salaries",
        template_df.drop(BATCH_COLUMN).schema,
        "id",
        buckets,
    )

    if increment := read_increment(
        spark, tables, "salary_records", columns, staging_table.progress
    ):
        staging_table.publish(
            _get_current_records_per_year(increment.rows, staging_table.next_number),
            increment.receipts,
        )
    for batch_id in list_pending_batches(staging_table, target_table.versions):
        log.info("merging the records of batch %s", batch_id)
        batch_df = staging_table.read(
            lambda partition: partition[BATCH_COLUMN] == batch_id
        ).drop(BATCH_COLUMN)
        target_table.merge(batch_df, current_records, {BATCH_COLUMN: batch_id})
    return target_table.read()


def _get_current_records_per_year(
    records_df: DataFrame, delivery_number: int
) -> DataFrame:
    yearly_df = records_df.select(
        *RECORD_COLUMNS, F.trunc("loaded_on", "year").alias(BATCH_COLUMN)
    )
    return current_records(yearly_df, per=[BATCH_COLUMN]).withColumn(
        BATCH_COLUMN, make_batch_id(delivery_number, BATCH_COLUMN)
    )
