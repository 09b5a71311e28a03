"""Exact sets of ids per group, stored as 64-bit bitmaps.

Each row of a set covers a ``block`` of 64 consecutive ids, and its ``members`` bitmap has one bit
set for each id present. Sequential ids share blocks, which reduces shuffle and storage size by up
to 64 times. Sparse ids take one row each, as they would without bitmaps. A large group spans many
blocks, which are distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.numbers import null_to_zero


def build_member_sets(
    df: DataFrame, keys: Sequence[ColumnOrName], member_col: str, *measures: Column
) -> DataFrame:
    """Build the bitmap set of ``member_col`` values per key, aggregating ``measures`` per block.

    Rows with a null member form a block whose ``members`` is null. For non-integral column types,
    each distinct value gets its own block.
    """
    value = F.col(member_col)
    one = F.lit(1).cast("long")
    if isinstance(df.schema[member_col].dataType, IntegralType):
        block = F.shiftright(value, 6)
        bit = F.call_function("shiftleft", one, value.bitwiseAND(63).cast("int"))
    else:
        block, bit = value, F.when(value.isNotNull(), one)
    return df.groupBy(*keys, block.alias("block")).agg(
        F.bit_or(bit).alias("members"), *measures
    )


def union_member_sets(
    bitmaps: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Union all bitmap sets that share the given keys."""
    return bitmaps.groupBy(*keys, "block").agg(
        F.bit_or("members").alias("members"), *measures
    )


def member_count(members: ColumnOrName = "members") -> Column:
    """Compute a set's cardinality by summing the bit counts of its blocks."""
    return null_to_zero(F.sum(F.bit_count(members)))
