"""Exact counts per group, using partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, quoted
from tallyworks.functions.dates import Period
from tallyworks.operators.members import member_count, build_member_sets


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str, counted: str | None = None
) -> DataFrame:
    """Count each group's rows, or its non-null values of ``counted``, as ``output_col``.

    Null keys form their own group. With no keys, the result is one row, even for empty input.
    """
    return df.groupBy(*keys).agg(F.count(counted or "*").alias(output_col))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows by grouping, which supports map columns, unlike ``distinct()``."""
    return count_by(df, [quoted(name) for name in df.columns], "_copies").drop(
        "_copies"
    )


def distinct_count(*columns: str) -> Column:
    """Return the exact distinct count of a column or a combination of columns.

    For a single column, nulls are ignored. Combinations containing nulls are counted, whereas
    ``count_distinct(a, b)`` would skip them. Spark shuffles on both the grouping keys and
    ``columns``, so a large group is distributed across all tasks.
    """
    return F.count_distinct(F.struct(*columns) if len(columns) > 1 else columns[0])


def aggregate_per_period(
    df: DataFrame,
    time_col: ColumnOrName,
    period: Period,
    *measures: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` per key and period. Rows with a null time form their own period."""
    grouped = df.groupBy(
        *keys, period.bucket(as_column(time_col)).alias("_period")
    ).agg(*measures)
    measure_columns = grouped.columns[len(keys) + 1 :]
    return grouped.select(*keys, *period.labels(F.col("_period")), *measure_columns)


def count_distinct_per_period(
    df: DataFrame,
    time_col: ColumnOrName,
    period: Period,
    columns: Sequence[str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``distinct_count`` of ``columns`` per key and period as ``output_col``.

    The first column is packed into bitmaps (see ``members``), so list the sequential id first.
    """
    bitmap_col, *other_columns = columns
    bucket = period.bucket(as_column(time_col)).alias("_period")
    bitmaps = build_member_sets(df, [*keys, bucket, *other_columns], bitmap_col)
    # In a multi-column count, the block for a null id counts as one member.
    members = F.coalesce("members", F.lit(1)) if other_columns else F.col("members")
    counts = bitmaps.groupBy(*keys, "_period").agg(
        member_count(members).alias(output_col)
    )
    return counts.select(*keys, *period.labels(F.col("_period")), output_col)
