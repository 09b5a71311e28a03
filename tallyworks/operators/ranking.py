"""Sorting and top-k selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.ordering import ascending, descending
from tallyworks.functions.predicates import all_not_null, is_number
from tallyworks.operators.sizing import get_shuffle_partitions
from tallyworks.operators.skew import ROW_HASH_COLUMN, with_row_hash


def sort_ascending(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending by the columns, nulls last."""
    return df.orderBy(*map(ascending, columns))


def sort_descending(df: DataFrame, measure: str | int) -> DataFrame:
    """Sort descending by a column, given by name or 1-based position, nulls first.

    The other columns break ties. This makes the order deterministic and lets the sort split a
    heavily skewed value, such as a count of one, across partitions.
    """
    sort_col = df.columns[measure - 1] if isinstance(measure, int) else measure
    tiebreakers = [column for column in df.columns if column != sort_col]
    return df.orderBy(descending(sort_col), *map(ascending, tiebreakers))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    No task receives an entire group: Spark pushes the limit below the shuffle, so each task emits
    at most ``k`` rows per key. This only applies for ``k`` up to ``windowGroupLimitThreshold``.
    Above that, each group is first split into hash buckets and limited within each bucket.
    """

    def limit_per_group(rows: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = with_row_hash(df).withColumn(
            ROW_HASH_COLUMN, F.pmod(ROW_HASH_COLUMN, F.lit(get_shuffle_partitions(df)))
        )
        df = limit_per_group(salted, *keys, ROW_HASH_COLUMN).drop(
            ROW_HASH_COLUMN, rank_col
        )
    return limit_per_group(df, *keys).withColumn(rank_col, F.col(rank_col).cast("long"))


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with all columns. Null keys form one group."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def rows_at_max(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows with the maximum ``value_col``, ignoring null and NaN.

    The maximum is a scalar subquery, so ``df`` is filtered without a shuffle, however many rows tie.
    """
    return df.filter(F.col(value_col) == _aggregate_max(df, value_col).scalar())


def max_with_match(
    df: DataFrame, other: DataFrame, keys: Sequence[str], value_col: str
) -> Column:
    """Return the maximum ``value_col`` among the rows of ``df`` whose key occurs in ``other``.

    A single aggregation reduces both sides to one row per key, so either side may be skewed.
    """
    flagged_keys = other.select(*keys, F.lit(True).alias("_matched"))
    combined = df.filter(is_number(value_col)).unionByName(
        flagged_keys, allowMissingColumns=True
    )
    per_key = combined.groupBy(*keys).agg(
        F.max(value_col).alias(value_col), F.max("_matched").alias("_found")
    )
    return _aggregate_max(
        per_key.filter(all_not_null(*keys, "_found")), value_col
    ).scalar()


def _aggregate_max(df: DataFrame, value_col: str) -> DataFrame:
    # Avoid a filter so that Spark can compute the maxima of several columns in one table scan.
    return df.agg(F.max(F.when(is_number(value_col), F.col(value_col))))
