"""Worker salary queries and peer comparisons.

Department refers to ``workers.department``, the free text entered at hiring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null, matches_pattern
from tallyworks.operators.groups import with_group_means
from tallyworks.operators.hierarchy import with_descendant_totals
from tallyworks.operators.regression import fit_additive_model
from tallyworks.operators.sketches import estimate_quantiles
from tallyworks.operators.trimming import trimmed_means
from tallyworks.sources.tables import Tables, read_table, read_all_columns


def salaries_outside_band(
    spark: SparkSession, tables: Tables, *, low: int = 30_000, high: int = 70_000
) -> DataFrame:
    """Return all columns for workers whose salary is at most ``low`` or at least ``high``."""
    workers = read_all_columns(spark, tables, "workers", "salary")
    return workers.filter((F.col("salary") <= low) | (F.col("salary") >= high))


SALARIES_OUTSIDE_BAND_SQL = (
    "SELECT * FROM workers WHERE salary <= 30000 OR salary >= 70000"
)


def pay_by_title_pattern(
    spark: SparkSession, tables: Tables, *, pattern: str = "%CAPTAIN%POLICE%"
) -> DataFrame:
    """Return names and base pay of workers whose title matches a case-sensitive LIKE pattern."""
    workers = read_table(
        spark, tables, "workers", "first_name", "last_name", "basepay", "jobtitle"
    )
    return workers.filter(matches_pattern("jobtitle", pattern)).drop("jobtitle")


PAY_BY_TITLE_PATTERN_SQL = """
SELECT first_name, last_name, basepay FROM workers WHERE jobtitle LIKE '%CAPTAIN%POLICE%'
"""


def salary_vs_department_mean(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each worker's salary with the mean salary of their department."""
    workers = read_table(spark, tables, "workers", "department", "first_name", "salary")
    return with_group_means(workers, ["department"], {"average_salary": "salary"})


SALARY_VS_DEPARTMENT_MEAN_SQL = """
SELECT department, first_name, salary, avg(salary) OVER colleagues AS average_salary
FROM workers WINDOW colleagues AS (PARTITION BY department)
"""


def above_department_mean(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return workers whose salary exceeds their department's overall mean."""
    columns = ("worker_id", "department", "first_name", "salary")
    workers = read_table(spark, tables, "workers", *columns)
    workers_with_mean = with_group_means(
        workers, ["department"], {"average_salary": "salary"}
    )
    return workers_with_mean.filter(F.col("salary") > F.col("average_salary"))


ABOVE_DEPARTMENT_MEAN_SQL = """
SELECT worker_id, department, first_name, salary, avg(salary) OVER colleagues AS average_salary
FROM workers WINDOW colleagues AS (PARTITION BY department)
QUALIFY salary > average_salary
"""


def approx_salary_bands(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the p10, p50 and p90 salary per department, as bounds for salary band reports.

    Each estimate is an actual salary in the department, with at most one percentile of rank error.
    """
    workers = read_table(spark, tables, "workers", "department", "salary")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return estimate_quantiles(
        workers, ["department"], "salary", quantiles, count="salary_count"
    )


def department_mean_without_outliers(
    spark: SparkSession, tables: Tables, *, factor: float = 2.0
) -> DataFrame:
    """Return each department's mean salary after iteratively trimming high outliers.

    Only positive salaries are considered. Each iteration drops those above ``factor`` times the
    current mean, until none exceeds it. The result includes the dropped and iteration counts.
    """
    workers = read_table(spark, tables, "workers", "department", "salary")
    trimmed = trimmed_means(workers, ["department"], "salary", factor)
    return trimmed.withColumnsRenamed({"mean": "average_salary", "cuts": "rounds"})


DEPARTMENT_MEAN_WITHOUT_OUTLIERS_SQL = """
WITH RECURSIVE cuts AS (
    SELECT department, list(salary::HUGEINT) AS kept, count(*) AS paid, 0::BIGINT AS made
    FROM workers WHERE salary > 0 GROUP BY department
    UNION ALL
    SELECT department, [s FOR s IN kept IF s * len(kept) <= 2 * total], paid, made + 1
    FROM (SELECT *, list_sum(kept) AS total FROM cuts)
    WHERE list_max(kept) * len(kept) > 2 * total
)
SELECT department, len(kept) AS kept_count, paid - len(kept) AS dropped_count,
       list_avg(kept) AS average_salary, made AS rounds
FROM cuts QUALIFY made = max(made) OVER (PARTITION BY department)
"""


def expected_salary_model(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each worker's actual and predicted salary.

    The model is a least-squares regression with fixed effects for department and location, and a
    linear term for joining date in days. Workers with a null salary or joining date are excluded.
    """
    columns = ("worker_id", "salary", "department", "location", "joining_date")
    workers = (
        read_table(spark, tables, "workers", *columns)
        .filter(all_not_null("salary", "joining_date"))
        .withColumn("joining_day", F.unix_date("joining_date"))
    )
    model = fit_additive_model(
        workers, "salary", ["department", "location"], ["joining_day"]
    )
    predictions = model.predict(workers, "expected_salary")
    return predictions.select("worker_id", "salary", "expected_salary")


def reporting_line_payroll(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each worker's salary with the headcount, payroll and depth of their reporting tree.

    The hierarchy may be arbitrarily deep and contain cycles; a worker is never their own report.
    """
    workers = read_table(spark, tables, "workers", "worker_id", "salary", "manager_id")
    return with_descendant_totals(workers, "worker_id", "manager_id", "salary").select(
        "worker_id",
        "salary",
        F.col("descendant_count").alias("report_count"),
        F.col("descendant_total").alias("report_payroll"),
        F.col("descendant_depth").alias("levels"),
    )


REPORTING_LINE_PAYROLL_SQL = """
WITH RECURSIVE climbs AS (
    SELECT salary, manager_id AS reached, [worker_id] AS passed FROM workers
    WHERE manager_id <> worker_id
    UNION ALL
    SELECT climbs.salary, manager_id, list_append(passed, worker_id)
    FROM climbs JOIN workers ON worker_id = reached
    WHERE manager_id <> worker_id AND NOT list_contains(passed, manager_id)
)
SELECT worker_id, workers.salary, count(reached) AS report_count,
       coalesce(sum(climbs.salary), 0)::BIGINT AS report_payroll,
       coalesce(max(len(passed)), 0) AS levels
FROM workers LEFT JOIN climbs ON reached = worker_id GROUP BY ALL
"""
