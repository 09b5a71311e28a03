"""Mitigate data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyworks.functions.columns import quoted
from tallyworks.functions.numbers import null_to_zero
from tallyworks.operators.sizing import get_shuffle_partitions

SALT_COLUMN = "_salt"
ROW_HASH_COLUMN = "_spread"

# A hot key is split across salts, which hash to arbitrary partitions. Each salt covers far fewer
# rows than an average partition, so several can share a partition without causing skew.
_SALTS_PER_PARTITION = 16
_MAX_SALTS = 32_768

# With at least this many hash buckets per salt, the replicated side of the join grows by about an
# eighth at most.
_BUCKETS_PER_SALT = 8

_HASHABLE_TYPES = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)


def with_row_hash(df: DataFrame) -> DataFrame:
    """Append ``ROW_HASH_COLUMN``, a well-distributed hash that is stable across task retries.

    Random or counter-based salts change on a retry, which can drop or duplicate rows. This hashes
    the row's content and, when ``df`` is read directly from Parquet, its row index in the file,
    which also distinguishes exact duplicates.
    """
    if ROW_HASH_COLUMN in df.columns:
        return df
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    try:
        row_index = df.metadataColumn("_metadata").getField("row_index")
        return df.withColumn(ROW_HASH_COLUMN, F.xxhash64(*hash_cols, row_index))
    except AnalysisException:
        return df.withColumn(ROW_HASH_COLUMN, F.xxhash64(*hash_cols, F.lit(0)))


def tie_breaker(df: DataFrame, *columns: str) -> Column:
    """Return a hash of the columns that is cheap to shuffle and splits sort ties evenly."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(get_shuffle_partitions(df) * _SALTS_PER_PARTITION)
    )


def normalize_join_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Return a key struct cast to both sides' common types, as hashes depend on numeric width."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.struct(
        *(F.col(key.name).cast(key.dataType).alias(key.name) for key in common_schema)
    )


def hash_bucket(key: Column, bits: int) -> Column:
    """Hash ``key`` into one of ``2 ** bits`` buckets."""
    return F.xxhash64(key).bitwiseAND(2**bits - 1)


def salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], *, exact: bool = False
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a shuffle join so that no hot key in ``df`` overloads a task.

    Returns both sides and their join keys. The rows of a hot key are distributed over salts
    numbered from 1, as many as its row count requires, and its ``lookup`` rows are replicated once
    per salt. Other keys get salt 0. Detecting hot keys adds one scan of the key columns of ``df``
    to the plan, which stays lazy.

    Keys are counted by hash bucket, so keys that collide with a hot key are also salted. With
    ``exact`` they are counted individually, so every salted key is guaranteed to occur in ``df``.
    """
    max_salts = min(get_shuffle_partitions(df) * _SALTS_PER_PARTITION, _MAX_SALTS)
    join_key = normalize_join_key(df, lookup, keys)
    bucket = (
        join_key
        if exact
        else hash_bucket(join_key, (max_salts * _BUCKETS_PER_SALT).bit_length())
    )

    # Safe to broadcast: fewer than _MAX_SALTS rows, regardless of input size.
    hot_buckets = F.broadcast(_find_hot_buckets(df, bucket, max_salts))
    num_salts = F.col("_slices")
    row_salt = null_to_zero(F.pmod(ROW_HASH_COLUMN, num_salts) + 1)
    all_salts = F.coalesce(F.sequence(F.lit(1), num_salts), F.array(F.lit(0)))

    def add_salt(side: DataFrame, salt: Column, columns: Sequence[str]) -> DataFrame:
        with_salt_counts = side.join(hot_buckets, bucket == F.col("_bucket"), "left")
        return with_salt_counts.select(*map(quoted, columns), salt.alias(SALT_COLUMN))

    return (
        add_salt(with_row_hash(df), row_salt, df.columns),
        add_salt(lookup, F.explode(all_salts), lookup.columns),
        [*keys, SALT_COLUMN],
    )


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the rows that ``salt_hot_keys`` would salt, and the rest. Null counts as a key."""
    salted, _, _ = salt_hot_keys(df, df, keys)
    is_hot = F.col(SALT_COLUMN) > 0
    return salted.filter(is_hot).drop(SALT_COLUMN), salted.filter(~is_hot).drop(
        SALT_COLUMN
    )


def _find_hot_buckets(df: DataFrame, bucket: Column, max_salts: int) -> DataFrame:
    """Return the buckets with over ``1 / max_salts`` of the rows, and the salt count for each."""
    bucket_sizes = df.groupBy(bucket.alias("_bucket")).count()
    rows_per_salt = bucket_sizes.agg(F.sum("count") / max_salts).scalar()
    salt_counts = bucket_sizes.select(
        "_bucket", F.ceil(F.col("count") / rows_per_salt).alias("_slices")
    )
    return salt_counts.filter(F.col("_slices") > 1)
