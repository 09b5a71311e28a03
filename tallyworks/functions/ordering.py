"""Sort orders that treat null as greater than every other value, as PostgreSQL does.

Spark's default is the opposite. Null ordering affects which rows a ranking returns, not just
their order, so every sort in the library goes through these functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column


def ascending(column: ColumnOrName) -> Column:
    """Sort ascending with nulls last."""
    return as_column(column).asc_nulls_last()


def descending(column: ColumnOrName) -> Column:
    """Sort descending with nulls first."""
    return as_column(column).desc_nulls_first()


def rank_key(*columns: str) -> Column:
    """Build a struct whose ``max`` is the first row when sorting ``descending`` on each column."""
    fields = [
        (F.isnull(column).alias(f"{column}_is_null"), F.col(column))
        for column in columns
    ]
    return F.struct(*(field for pair in fields for field in pair))
