"""Data quality audits of the input tables that the other reports depend on."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import CALENDAR_MONTH
from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.counting import count_by, aggregate_per_period
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.quality import (
    audit_foreign_key,
    count_nulls,
    find_spelling_variants,
)
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import Tables, read_table


class ForeignKey(NamedTuple):
    """A column that references the key of another table."""

    table: str
    column: str
    target: str
    key: str


FOREIGN_KEYS = (
    ForeignKey("workers", "department_id", "departments", "id"),
    ForeignKey("worker_titles", "worker_ref_id", "workers", "worker_id"),
    ForeignKey("survey_responses", "employee_id", "workers", "worker_id"),
    ForeignKey("online_orders", "cust_id", "shop_customers", "id"),
    ForeignKey("app_events", "post_id", "posts", "post_id"),
)

# The free-text columns that reports group or filter by, for each table.
CATEGORICAL_COLUMNS = {
    "departments": ("department",),
    "workers": ("department", "location", "jobtitle"),
    "worker_titles": ("worker_title",),
    "salary_records": ("first_name", "last_name"),
    "app_events": ("client_id", "event_name", "device", "reaction"),
    "shop_customers": (
        "first_name",
        "city",
        "home_library_code",
        "notice_preference_definition",
    ),
    "song_rankings": ("trackname", "artist", "chart_region"),
    "bike_trips": ("bike_number",),
    "hotel_stays": ("hotel_name", "city", "property_type"),
    "companies": ("sector",),
    "customer": ("c_mktsegment",),
}


def unmatched_key_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """For each foreign key, count the rows that joins drop because of null or unmatched keys."""

    def audit(fk: ForeignKey) -> DataFrame:
        child_df = read_table(spark, tables, fk.table, fk.column)
        parent_df = read_table(spark, tables, fk.target, fk.key)
        counts = audit_foreign_key(child_df, fk.column, parent_df, fk.key)
        return counts.select(F.lit(f"{fk.table}.{fk.column}").alias("link"), "*")

    return reduce(DataFrame.unionByName, map(audit, FOREIGN_KEYS))


UNMATCHED_KEY_AUDIT_SQL = "UNION ALL".join(f"""
    SELECT '{table}.{column}' AS link, count(*) AS row_count,
           count(*) - count({column}) AS null_rows,
           (SELECT count(r.{column}) FROM {table} r ANTI JOIN {target} t ON t.{key} = r.{column})
           AS unmatched_rows,
           (SELECT count(DISTINCT t.{key})
            FROM {target} t ANTI JOIN {table} r ON t.{key} = r.{column}) AS unused_keys
    FROM {table}
    """ for table, column, target, key in FOREIGN_KEYS)


def missing_value_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the nulls in every schema column. Counts, means and filters skip these rows."""
    null_counts = (
        count_nulls(read_table(spark, tables, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in SCHEMAS
    )
    return reduce(DataFrame.unionByName, null_counts)


MISSING_VALUE_AUDIT_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_rows
    FROM {table}
    """ for table, schema in SCHEMAS.items() for column in schema.names)


def read_categorical_values(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the ``CATEGORICAL_COLUMNS``, unpivoted into ``column_name`` and ``spelling``."""

    def unpivot_table(table: str) -> DataFrame:
        columns = CATEGORICAL_COLUMNS[table]
        pairs = (
            F.struct(F.lit(f"{table}.{column}"), F.col(column)) for column in columns
        )
        typed_pairs = (
            pair.cast("struct<column_name string, spelling string>") for pair in pairs
        )
        return read_table(spark, tables, table, *columns).select(
            F.inline(F.array(*typed_pairs))
        )

    return reduce(DataFrame.unionByName, map(unpivot_table, CATEGORICAL_COLUMNS))


def spelling_variant_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the spelling variants that split report groups, each with its canonical spelling.

    Reports compare strings exactly, so differences in case, Unicode form or whitespace create
    separate groups. The ``standardize_spellings`` job replaces only the variants listed here.
    """
    return find_spelling_variants(
        read_categorical_values(spark, tables), ["column_name"], "spelling"
    )


GROUPING_TEXTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}.{column}' AS column_name, {column} AS spelling FROM {table}"
    for table, columns in CATEGORICAL_COLUMNS.items()
    for column in columns
)

USUAL_SPELLINGS_SQL = rf"""
SELECT *, first_value(spelling) OVER alike AS usual_spelling
FROM (SELECT column_name, spelling, count(*) AS row_count FROM ({GROUPING_TEXTS_SQL}) GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY column_name,
        trim(regexp_replace(nfc_normalize(lower(spelling)), '[\pZ\x09-\x0D\x85]+', ' ', 'g'), ' ')
    ORDER BY row_count DESC, spelling
)
"""

SPELLING_VARIANT_AUDIT_SQL = (
    f"FROM ({USUAL_SPELLINGS_SQL}) WHERE spelling <> usual_spelling"
)


def department_mismatch_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count workers whose free-text department differs from the one ``department_id`` references.

    Some reports use the text and others the id, so these workers explain why their totals differ.
    """
    workers = read_table(spark, tables, "workers", "department_id", "department")
    departments = read_table(spark, tables, "departments", "id", "department")
    counts = count_by(
        workers.toDF("id", "typed_department"), ["id", "typed_department"], "workers"
    )
    return (
        join_lookup(counts, departments.toDF("id", "listed_department"), ["id"], "left")
        .filter(~F.col("typed_department").eqNullSafe(F.col("listed_department")))
        .groupBy("listed_department", "typed_department")
        .agg(F.sum("workers").alias("worker_count"))
    )


DEPARTMENT_MISMATCH_AUDIT_SQL = """
SELECT departments.department AS listed_department, workers.department AS typed_department,
       count(*) AS worker_count
FROM workers LEFT JOIN departments ON id = department_id
WHERE listed_department IS DISTINCT FROM typed_department GROUP BY ALL
"""


def late_event_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per month, count the events that arrived after month end and report the maximum delay.

    The delay indicates how long to wait before treating a month's figures as final.
    """
    events = read_table(spark, tables, "app_events", "time_id", "received_at")
    days_late = F.datediff("received_at", F.last_day("time_id")).cast("long")
    return aggregate_per_period(
        events.filter(all_not_null("time_id")),
        "time_id",
        CALENDAR_MONTH,
        F.count("*").alias("row_count"),
        F.count_if(days_late > 0).alias("late_rows"),
        F.greatest(F.max(days_late), F.lit(0)).alias("days_until_complete"),
    )


LATE_EVENT_AUDIT_SQL = """
SELECT strftime(time_id, '%Y-%m') AS year_month, count(*) AS row_count,
       count(*) FILTER (date_trunc('month', received_at) > time_id) AS late_rows,
       greatest(max(received_at)::DATE - last_day(max(time_id)), 0) AS days_until_complete
FROM app_events WHERE time_id IS NOT NULL GROUP BY ALL
"""
