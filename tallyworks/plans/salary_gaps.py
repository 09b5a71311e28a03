"""Differences in maximum salary between departments.

Workers are joined to departments on ``department_id``, and ids that share a department name are
grouped together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.groups import group_max_gap
from tallyworks.operators.pairs import generate_item_pairs
from tallyworks.sources.tables import Tables, read_table


def _get_top_salaries(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the department name and maximum salary for each department id.

    Workers are aggregated before the join, so a large department cannot skew it.
    """
    workers = read_table(spark, tables, "workers", "department_id", "salary")
    departments = read_table(spark, tables, "departments", "id", "department")
    top_salaries = workers.groupBy(F.col("department_id").alias("id")).agg(
        F.max("salary").alias("salary")
    )
    return top_salaries.join(departments, "id").select("department", "salary")


def salary_gap(
    spark: SparkSession,
    tables: Tables,
    *,
    first: str = "Marketing",
    second: str = "Engineering",
) -> DataFrame:
    """Return the absolute difference between two departments' maximum salaries.

    The result is null if either department has no non-null salary.
    """
    top_salaries = _get_top_salaries(spark, tables)
    return group_max_gap(
        top_salaries, "department", "salary", first, second, "salary_difference"
    )


def salary_gap_subqueries(
    spark: SparkSession,
    tables: Tables,
    *,
    first: str = "Marketing",
    second: str = "Engineering",
) -> DataFrame:
    """Compute the same result as ``salary_gap`` using two scalar subqueries."""
    top_salaries = _get_top_salaries(spark, tables)

    def get_top_salary(department: str) -> Column:
        return (
            top_salaries.filter(F.col("department") == department)
            .agg(F.max("salary"))
            .scalar()
        )

    gap = F.abs(get_top_salary(first) - get_top_salary(second))
    return spark.range(1).select(gap.alias("salary_difference"))


_TOP_SALARIES_SQL = """
SELECT departments.department AS name, max(salary) AS top
FROM workers JOIN departments ON departments.id = department_id
WHERE salary IS NOT NULL GROUP BY ALL
"""

SALARY_GAP_SQL = f"""
SELECT abs(max(top) FILTER (name = 'Marketing') - max(top) FILTER (name = 'Engineering'))
       AS salary_difference
FROM ({_TOP_SALARIES_SQL})
"""


def salary_gap_all_pairs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the absolute difference in maximum salary for every pair of departments.

    Departments with a null name or no salaries are excluded. Pairs are generated after aggregating
    by name, so the output size depends on the number of departments, not workers.
    """
    top_salaries = (
        _get_top_salaries(spark, tables)
        .filter(all_not_null("department", "salary"))
        .groupBy("department")
        .agg(F.max("salary").alias("salary"))
    )
    return generate_item_pairs(top_salaries, "department").select(
        F.col("a.department").alias("department_a"),
        F.col("b.department").alias("department_b"),
        F.abs(F.col("a.salary") - F.col("b.salary")).alias("salary_difference"),
    )


SALARY_GAP_ALL_PAIRS_SQL = f"""
WITH tops AS ({_TOP_SALARIES_SQL})
SELECT a.name AS department_a, b.name AS department_b, abs(a.top - b.top) AS salary_difference
FROM tops a JOIN tops b ON a.name < b.name
"""
