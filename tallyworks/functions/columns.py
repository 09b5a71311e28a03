"""Helpers for arguments that may be a Column or a column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Tables updated by key are hash-partitioned, so an update rewrites only the affected buckets.
BUCKET_COLUMN = "bucket"
DEFAULT_NUM_BUCKETS = 16


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark takes it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def hash_bucket(key: ColumnOrName, num_buckets: int) -> Column:
    """Return the hash bucket that a key is stored in, aliased as ``BUCKET_COLUMN``."""
    return (
        F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string").alias(BUCKET_COLUMN)
    )
