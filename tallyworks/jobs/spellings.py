"""Standardize categorical values in the report tables so spelling variants group together.

Each cleaned table is written to the work folder as ``NAME.parquet`` for reports to read. The
``spellings`` table next to them maps each spelling to its canonical form.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_to_zero
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.quality import find_canonical_spellings
from tallyworks.plans.audits import (
    CATEGORICAL_COLUMNS,
    USUAL_SPELLINGS_SQL,
    read_categorical_values,
)
from tallyworks.sources.folders import Folder, is_published, publishing
from tallyworks.sources.scratch import Scratch, resolve_work_folder
from tallyworks.sources.tables import Tables, open_table

log = logging.getLogger(__name__)

_COLUMN_NAMES = [
    f"{table}.{name}" for table, names in CATEGORICAL_COLUMNS.items() for name in names
]


def standardize_spellings(
    spark: SparkSession, tables: Tables, *, work_dir: str | None = None
) -> DataFrame:
    """Write a copy of each table with canonical spellings and return summary counts per column.

    The canonical spelling is the most frequent among a column's values that differ only in case,
    Unicode form or whitespace. All other data is copied unchanged. An interrupted run resumes with
    the missing tables. Existing output is never refreshed, so use a new folder for each cleanup.
    """
    folder = resolve_work_folder(spark, work_dir)
    canonical_df = find_canonical_spellings(
        read_categorical_values(spark, tables), ["column_name"], "spelling"
    )
    spellings_df = _write_if_absent(folder, "spellings", lambda: canonical_df)
    is_variant = F.col("spelling") != F.col("usual_spelling")
    with Scratch() as scratch:
        # Materialize the variants so their size is known. If they are small, no table is shuffled.
        variants_df = scratch.store(spellings_df.filter(is_variant))
        for name in CATEGORICAL_COLUMNS:
            build_cleaned_df = partial(
                _cleaned, open_table(spark, tables, name), name, variants_df
            )
            _write_if_absent(folder, f"{name}.parquet", build_cleaned_df)

    before_df = spellings_df.groupBy("column_name").agg(
        F.sum(F.when(is_variant, F.col("row_count"))).alias("changed_rows"),
        F.count("*").alias("spellings_before"),
    )
    cleaned_by_column = read_categorical_values(spark, folder.path).groupBy(
        "column_name"
    )
    after_df = cleaned_by_column.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("spelling").alias("spellings_after"),
    )
    columns_df = spark.range(1).select(
        F.explode(F.lit(_COLUMN_NAMES)).alias("column_name")
    )
    totals_df = columns_df.join(before_df, "column_name", "left").join(
        after_df, "column_name", "left"
    )
    metrics = ("row_count", "changed_rows", "spellings_before", "spellings_after")
    return totals_df.select(
        "column_name", *(null_to_zero(metric).alias(metric) for metric in metrics)
    )


def _write_if_absent(
    folder: Folder, name: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    job_params = {"job": standardize_spellings.__name__}
    if not is_published(folder / name, job_params):
        log.info("writing %s", name)
        with publishing(folder, name) as staging:
            staging.write_rows(build_df())
            staging.write_parameters(job_params)
    return folder.spark.read.parquet((folder / name).path)


def _cleaned(table: DataFrame, name: str, strays: DataFrame) -> DataFrame:
    for column in CATEGORICAL_COLUMNS[name]:
        column_variants_df = strays.filter(F.col("column_name") == f"{name}.{column}")
        replacements_df = column_variants_df.select("spelling", "usual_spelling").toDF(
            column, "_usual"
        )
        table = join_lookup(table, replacements_df, [column], "left")
        table = table.withColumn(column, F.coalesce("_usual", column)).drop("_usual")
    return table


SPELLING_TOTALS_SQL = f"""
SELECT column_name, coalesce(sum(row_count), 0)::BIGINT AS row_count,
       coalesce(sum(row_count) FILTER (spelling <> usual_spelling), 0)::BIGINT AS changed_rows,
       count(spelling) AS spellings_before, count(DISTINCT usual_spelling) AS spellings_after
FROM (SELECT unnest({_COLUMN_NAMES}) AS column_name)
LEFT JOIN ({USUAL_SPELLINGS_SQL}) USING (column_name) GROUP BY column_name
"""
