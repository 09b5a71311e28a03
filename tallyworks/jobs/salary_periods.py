"""Maintain a Type 2 history of each employee's current salary record for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import BUCKET_COLUMN, DEFAULT_NUM_BUCKETS
from tallyworks.jobs.deliveries import read_increment
from tallyworks.jobs.keyed_tables import BucketedTable
from tallyworks.operators.skew import split_hot_keys
from tallyworks.plans.salary_history import (
    RECORD_COLUMNS,
    current_records,
    latest_first_order,
)
from tallyworks.sources.scratch import Scratch, resolve_work_folder
from tallyworks.sources.tables import Tables, read_table


def salary_history_periods(
    spark: SparkSession,
    tables: Tables,
    *,
    buckets: int = DEFAULT_NUM_BUCKETS,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge new salary records into the history of validity periods and return the history.

    A record is current from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if still
    current). A record that was never current cannot become current later, so the history in
    ``work_dir/salary_periods`` is the only state needed to merge a delivery, even one that arrives
    out of order. Ids are split into ``buckets``, and only the affected buckets are rewritten.
    """
    columns = (*RECORD_COLUMNS, "loaded_on")

    def build_candidates(records: DataFrame) -> DataFrame:
        return _select_candidate_periods(
            records.withColumnRenamed("loaded_on", "valid_from")
        )

    template_df = build_candidates(
        read_table(spark, tables, "salary_records", *columns)
    )
    folder = resolve_work_folder(spark, work_dir) / "salary_periods"
    history_table = BucketedTable(folder, template_df.schema, "id", buckets)
    if increment := read_increment(
        spark, tables, "salary_records", columns, history_table.versions.progress
    ):
        with Scratch() as scratch:
            candidates_df = scratch.store(build_candidates(increment.rows))
            history_table.merge(
                candidates_df,
                _build_validity_periods,
                increment.receipts,
                gathered=True,
            )
    return history_table.read()


def _select_candidate_periods(records: DataFrame) -> DataFrame:
    """Return the records as open-ended candidate periods.

    Hot ids, which would overload a window task, are reduced to their top-ranked record per day.
    Doing the same for other ids would add a shuffle while barely reducing the window's input.
    """
    hot_df, non_hot_df = split_hot_keys(records, ["id"])
    daily_top_df = current_records(hot_df, per=["valid_from"])
    return non_hot_df.unionByName(daily_top_df).withColumn(
        "valid_to", F.lit(None).cast("date")
    )


def _build_validity_periods(records: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the earliest ``valid_from`` among the id's higher-ranked records.

    Periods that end on or before their start are dropped. This includes duplicates and records
    superseded on the same day.
    """
    rank_window = Window.partitionBy(BUCKET_COLUMN, "id").orderBy(
        *latest_first_order(), "valid_from"
    )
    superseded_on = F.min("valid_from").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods_df = records.withColumn("valid_to", superseded_on)
    return periods_df.filter(
        F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    )


SALARY_PERIODS_SQL = """
WITH days AS (SELECT DISTINCT id, loaded_on AS day FROM salary_records),
standing AS (
    SELECT DISTINCT ON (days.id, day) days.id, day, first_name, last_name, department_id, salary
    FROM days JOIN salary_records r ON r.id IS NOT DISTINCT FROM days.id AND loaded_on <= day
    ORDER BY salary DESC NULLS FIRST, department_id DESC NULLS FIRST, first_name, last_name
),
starts AS (SELECT * EXCLUDE (day), min(day) AS valid_from FROM standing GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM starts
"""
