"""Current salary queries over the payroll history, which retains superseded records.

Records arrive late and have no effective date. Salaries only increase, so the highest salary
identifies the latest record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.ordering import ascending, descending
from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.counting import distinct_count
from tallyworks.operators.ranking import sort_ascending, top_row_per_key
from tallyworks.sources.tables import Tables, read_table

RECORD_COLUMNS = ("id", "first_name", "last_name", "department_id", "salary")

# The current record ranks first when sorted by these columns descending, nulls first.
RECENCY_COLUMNS = ("salary", "department_id")


def latest_first_order() -> list[Column]:
    """Return the latest-first sort order for records. Names break ties deterministically."""
    return [
        *map(descending, RECENCY_COLUMNS),
        ascending("first_name"),
        ascending("last_name"),
    ]


def current_records(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the current record for each combination of ``id`` and any ``per`` columns."""
    return top_row_per_key(records, ["id", *per], latest_first_order())


def current_salary_record(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each employee's current record (highest salary, then department id), sorted by id."""
    records = read_table(spark, tables, "salary_records", *RECORD_COLUMNS)
    return sort_ascending(current_records(records), "id")


CURRENT_SALARY_RECORD_SQL = """
SELECT DISTINCT ON (id) id, first_name, last_name, department_id, salary
FROM salary_records
ORDER BY id, salary DESC NULLS FIRST, department_id DESC NULLS FIRST, first_name, last_name
"""


def max_salary_per_assignment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the maximum salary per employee id, name and department, sorted by id."""
    records = read_table(spark, tables, "salary_records", *RECORD_COLUMNS)
    group_keys = ("id", "first_name", "last_name", "department_id")
    max_salaries = records.groupBy(*group_keys).agg(F.max("salary").alias("max_salary"))
    return sort_ascending(max_salaries, *group_keys)


MAX_SALARY_PER_ASSIGNMENT_SQL = """
SELECT id, first_name, last_name, department_id, max(salary) AS max_salary
FROM salary_records GROUP BY ALL
"""


def current_payroll_by_department(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return headcount, payroll and mean salary per department name, using current records only.

    Records with a null id are excluded. Unmatched and unnamed departments are grouped under null.
    """
    records = read_table(spark, tables, "salary_records", "id", *RECENCY_COLUMNS)
    departments = read_table(spark, tables, "departments", "id", "department")
    sort_order = [descending(column) for column in RECENCY_COLUMNS]
    per_department_id = (
        top_row_per_key(records.filter(all_not_null("id")), ["id"], sort_order)
        .groupBy(F.col("department_id").alias("id"))
        .agg(
            F.count("*").alias("employees"),
            F.count("salary").alias("paid"),
            F.sum("salary").alias("payroll"),
        )
    )
    return (
        per_department_id.join(departments, "id", "left")
        .groupBy("department")
        .agg(
            F.sum("employees").alias("employee_count"),
            F.sum("payroll").alias("total_salary"),
            F.try_divide(F.sum("payroll"), F.sum("paid")).alias("average_salary"),
        )
    )


CURRENT_PAYROLL_BY_DEPARTMENT_SQL = f"""
SELECT department, count(*) AS employee_count, sum(salary)::BIGINT AS total_salary,
       avg(salary) AS average_salary
FROM ({CURRENT_SALARY_RECORD_SQL}) records LEFT JOIN departments ON departments.id = department_id
WHERE records.id IS NOT NULL GROUP BY ALL
"""


def salary_progression(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each employee's first and latest non-null salary and their number of raises."""
    return (
        read_table(spark, tables, "salary_records", "id", "salary")
        .filter(all_not_null("id", "salary"))
        .groupBy("id")
        .agg(
            F.min("salary").alias("first_salary"),
            F.max("salary").alias("latest_salary"),
            (distinct_count("salary") - 1).alias("raise_count"),
        )
    )


SALARY_PROGRESSION_SQL = """
SELECT id, min(salary) AS first_salary, max(salary) AS latest_salary, count(*) - 1 AS raise_count
FROM (SELECT DISTINCT id, salary FROM salary_records WHERE id IS NOT NULL AND salary IS NOT NULL)
GROUP BY ALL
"""
