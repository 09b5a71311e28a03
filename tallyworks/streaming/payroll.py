"""Streaming headcount and payroll aggregates over salary records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import BUCKET_COLUMN, DEFAULT_NUM_BUCKETS, hash_bucket
from tallyworks.functions.ordering import rank_key
from tallyworks.functions.predicates import all_not_null
from tallyworks.plans.salary_history import CURRENT_SALARY_RECORD_SQL, RECENCY_COLUMNS
from tallyworks.sources.tables import Tables, read_stream
from tallyworks.streaming.memory import KeyedState, maintain_totals
from tallyworks.streaming.runner import DEFAULT_TRIGGER, Pace, prepare_stream_folder


def stream_department_payroll(
    spark: SparkSession,
    tables: Tables,
    *,
    buckets: int = DEFAULT_NUM_BUCKETS,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain headcount and payroll per department id, from each employee's current record.

    State is hashed by id into ``buckets`` buckets. When a newer record arrives, the old one is
    retracted from its department's totals, so a transferred employee no longer counts there.
    """
    columns = ("id", *RECENCY_COLUMNS)
    records = read_stream(
        spark, tables, "salary_records", columns, pace.files_per_batch
    )

    def get_latest_records(batch: DataFrame) -> DataFrame:
        by_employee = batch.filter(all_not_null("id")).groupBy(
            hash_bucket("id", buckets), "id"
        )
        return by_employee.agg(F.max(rank_key(*RECENCY_COLUMNS)).alias("value"))

    state = KeyedState(
        get_latest_records, F.max, partition_by=[BUCKET_COLUMN], serial="id"
    )
    folder = prepare_stream_folder(
        spark, work_dir, "stream_department_payroll", buckets=buckets
    )
    return maintain_totals(
        records, state, _compute_payroll_deltas, _aggregate_payroll, folder, pace
    ).drop("paid_count")


def _compute_payroll_deltas(changed: DataFrame) -> DataFrame:
    """Return deltas that add each new record to its department and retract the previous record."""

    def build_deltas(record_column: str, sign: int) -> DataFrame:
        salary = F.col(record_column)["salary"]
        return changed.filter(all_not_null(record_column)).select(
            f"{record_column}.department_id",
            F.lit(sign).alias("employee_count"),
            (sign * salary).alias("total_salary"),
            (sign * salary.isNotNull().cast("int")).alias("paid_count"),
        )

    return build_deltas("value", 1).union(build_deltas("before", -1))


def _aggregate_payroll(entries: DataFrame) -> DataFrame:
    totals_df = entries.groupBy("department_id").agg(
        F.sum("employee_count").alias("employee_count"),
        F.when(F.sum("paid_count") > 0, F.sum("total_salary")).alias("total_salary"),
        F.sum("paid_count").alias("paid_count"),
    )
    return totals_df.filter(F.col("employee_count") > 0)


DEPARTMENT_PAYROLL_SQL = f"""
SELECT department_id, count(*) AS employee_count, sum(salary)::BIGINT AS total_salary
FROM ({CURRENT_SALARY_RECORD_SQL}) WHERE id IS NOT NULL GROUP BY ALL
"""
