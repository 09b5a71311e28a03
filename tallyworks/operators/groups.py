"""Append group-level aggregates to each row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_group_summary


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Append named aggregates of each row's group. Null keys form their own group.

    Equivalent to ``aggregate.over(Window.partitionBy(*keys))``. A window would shuffle each entire
    group to one task; this aggregates in parallel and joins the results back, so the rows of large
    groups are never shuffled. ``df`` is read three times: pass it through ``prepare_for_reuse`` if
    it is expensive to compute.
    """
    summary = df.groupBy(*keys).agg(*aggregates, F.count("*").alias("_size"))
    return join_group_summary(df, summary, keys, "_size")


def with_group_means(
    df: DataFrame, keys: Sequence[str], means: Mapping[str, str]
) -> DataFrame:
    """Append group means. ``means`` maps each output column to the input column to average."""
    return with_group_aggregates(
        df,
        keys,
        *(
            F.avg(value_col).alias(output_col)
            for output_col, value_col in means.items()
        ),
    )


def rows_at_group_max(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return all rows with their group's maximum non-null ``value_col``, plus ``aggregates``."""
    with_max = with_group_aggregates(
        df, keys, F.max(value_col).alias("_highest"), *aggregates
    )
    return with_max.filter(F.col(value_col) == F.col("_highest")).drop("_highest")


def group_max_gap(
    df: DataFrame,
    group_col: str,
    value_col: str,
    group_a: object,
    group_b: object,
    output_col: str,
) -> DataFrame:
    """Return one row with the absolute difference of two group maxima; null if either is missing."""

    def group_max(group: object) -> Column:
        return F.max(F.when(F.col(group_col) == group, F.col(value_col)))

    filtered = df.filter(F.col(group_col).isin(group_a, group_b))
    return filtered.agg(
        F.abs(group_max(group_a) - group_max(group_b)).alias(output_col)
    )
