"""Hiring queries by department and joining date. Department is the free text entered at hiring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import YEAR
from tallyworks.operators.counting import count_by, aggregate_per_period
from tallyworks.operators.ranking import sort_descending
from tallyworks.sources.tables import Tables, read_table


def hires_since_date(
    spark: SparkSession, tables: Tables, *, since: date = date(2014, 4, 1)
) -> DataFrame:
    """Count workers per department who joined on or after ``since``, highest count first."""
    workers = read_table(spark, tables, "workers", "department", "joining_date")
    recent_hires = workers.filter(F.col("joining_date") >= since)
    return sort_descending(
        count_by(recent_hires, ["department"], "worker_count"), "worker_count"
    )


HIRES_SINCE_DATE_SQL = """
SELECT department, count(*) AS worker_count
FROM workers WHERE joining_date >= DATE '2014-04-01' GROUP BY ALL
"""


def _read_hires_from_month(
    spark: SparkSession, tables: Tables, month: int
) -> DataFrame:
    workers = read_table(spark, tables, "workers", "department", "joining_date")
    return workers.filter(F.month("joining_date") >= month)


def hires_from_month(
    spark: SparkSession, tables: Tables, *, month: int = 4
) -> DataFrame:
    """Count workers per department who joined from ``month`` through December of any year."""
    return count_by(
        _read_hires_from_month(spark, tables, month), ["department"], "worker_count"
    )


HIRES_FROM_MONTH_SQL = """
SELECT department, count(*) AS worker_count
FROM workers WHERE month(joining_date) >= 4 GROUP BY ALL
"""


def department_hires_from_month(
    spark: SparkSession, tables: Tables, *, department: str = "Admin", month: int = 4
) -> DataFrame:
    """Count workers in ``department`` who joined from ``month`` through December of any year."""
    hires = _read_hires_from_month(spark, tables, month)
    return count_by(hires.filter(F.col("department") == department), [], "worker_count")


DEPARTMENT_HIRES_FROM_MONTH_SQL = """
SELECT count(*) AS worker_count FROM workers WHERE department = 'Admin' AND month(joining_date) >= 4
"""


def yearly_hires(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the hire count and mean salary per department and joining year."""
    workers = read_table(
        spark, tables, "workers", "department", "joining_date", "salary"
    )
    return aggregate_per_period(
        workers,
        "joining_date",
        YEAR,
        F.count("*").alias("worker_count"),
        F.avg("salary").alias("average_salary"),
        keys=["department"],
    )


YEARLY_HIRES_SQL = """
SELECT department, year(joining_date) AS year, count(*) AS worker_count,
       avg(salary) AS average_salary
FROM workers GROUP BY ALL
"""
