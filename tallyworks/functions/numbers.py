"""Helpers for exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType

from tallyworks.functions.columns import ColumnOrName


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def widen_numeric_type(data_type: DataType) -> DataType:
    """Widen ``data_type`` so that sums and multiples neither overflow nor lose precision."""
    if isinstance(data_type, IntegralType):
        return DecimalType(38, 0)
    if isinstance(data_type, DecimalType):
        return DecimalType(38, data_type.scale)
    return DoubleType()
