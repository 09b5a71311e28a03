"""Job titles of the highest-paid workers. Ties and duplicate title rows are preserved.

The reports differ in how they handle a top earner with no title.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.groups import rows_at_group_max
from tallyworks.operators.joins import (
    join_children,
    join_selective_lookup,
    prefilter_by_keys,
)
from tallyworks.operators.ranking import max_with_match, rows_at_max
from tallyworks.sources.tables import Tables, read_table

PAY_MEASURES = ("salary", "basepay")


def read_titles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read worker titles, renaming the join key to ``worker_id`` to match ``workers``."""
    titles = read_table(spark, tables, "worker_titles", "worker_ref_id", "worker_title")
    return titles.withColumnRenamed("worker_ref_id", "worker_id")


def top_earner_titles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the titles of the highest-paid workers among those who have a title."""
    workers = read_table(spark, tables, "workers", "worker_id", "salary")
    titles = read_titles(spark, tables)
    max_salary = max_with_match(workers, titles, ["worker_id"], "salary")
    top_earners = workers.filter(F.col("salary") == max_salary)
    return join_selective_lookup(titles, top_earners, ["worker_id"]).select(
        "worker_title"
    )


TOP_EARNER_TITLES_SQL = """
SELECT worker_title FROM workers JOIN worker_titles ON worker_ref_id = worker_id
QUALIFY salary = max(salary) OVER ()
"""


def _get_overall_top_earners(spark: SparkSession, tables: Tables) -> DataFrame:
    workers = read_table(spark, tables, "workers", "worker_id", *PAY_MEASURES)
    top_earners_per_measure = (
        rows_at_max(workers, measure).select(
            F.lit(measure).alias("measure"), "worker_id"
        )
        for measure in PAY_MEASURES
    )
    return reduce(DataFrame.unionByName, top_earners_per_measure)


_OVERALL_TOP_EARNERS_SQL = """
SELECT 'salary' AS measure, worker_id FROM workers QUALIFY salary = max(salary) OVER ()
UNION ALL
SELECT 'basepay', worker_id FROM workers WHERE NOT isnan(basepay)
QUALIFY basepay = max(basepay) OVER ()
"""


def overall_top_earner_titles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the titles of the highest-paid workers overall, by salary and by base pay.

    A top earner with no title is dropped, with no fallback to the next-highest earner.
    """
    top_earners = _get_overall_top_earners(spark, tables)
    joined = join_selective_lookup(
        read_titles(spark, tables), top_earners, ["worker_id"]
    )
    return joined.select("measure", "worker_title")


OVERALL_TOP_EARNER_TITLES_SQL = f"""
SELECT measure, worker_title
FROM ({_OVERALL_TOP_EARNERS_SQL}) JOIN worker_titles ON worker_ref_id = worker_id
"""


def top_earners_with_untitled(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the overall top earners by salary and by base pay, left-joined to their titles."""
    top_earners = _get_overall_top_earners(spark, tables)
    titles = prefilter_by_keys(read_titles(spark, tables), top_earners, ["worker_id"])
    joined = join_children(top_earners, titles, ["worker_id"])
    return joined.select("measure", "worker_id", "worker_title")


TOP_EARNERS_WITH_UNTITLED_SQL = f"""
SELECT measure, worker_id, worker_title
FROM ({_OVERALL_TOP_EARNERS_SQL}) LEFT JOIN worker_titles ON worker_ref_id = worker_id
"""


def department_top_earner_titles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the titles of the highest-paid workers in each department.

    A top earner with no title is dropped, so a department may be missing from the result.
    """
    workers = read_table(spark, tables, "workers", "department", "worker_id", "salary")
    top_earners = rows_at_group_max(workers, ["department"], "salary")
    joined = join_selective_lookup(
        read_titles(spark, tables), top_earners, ["worker_id"]
    )
    return joined.select("department", "worker_id", "salary", "worker_title")


DEPARTMENT_TOP_EARNER_TITLES_SQL = """
SELECT department, worker_id, salary, worker_title
FROM (FROM workers QUALIFY salary = max(salary) OVER (PARTITION BY department))
JOIN worker_titles ON worker_ref_id = worker_id
"""
